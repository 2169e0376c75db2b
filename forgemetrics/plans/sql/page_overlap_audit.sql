-- Pull requests listed more than once within one fetch run.
SELECT org, repo, fetched_at, number, count(*) AS copies, list_sort(list_distinct(list(page))) AS pages,
    count(DISTINCT (id, state, title, url, "user", created_at, updated_at, merged_at, closed_at,
                    auto_merge, assignee, requested_reviewers, draft)) AS distinct_records
FROM pull_requests
GROUP BY org, repo, fetched_at, number
HAVING count(*) >= 2
