-- Ten most active authors per repository.
WITH pr_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(updated_at AS TIMESTAMPTZ) END AS u_ts FROM pull_requests
), pr_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY org, repo, number
        ORDER BY fetched_at DESC, u_ts DESC NULLS LAST,
                 CASE state WHEN 'closed' THEN 2 WHEN 'open' THEN 1 ELSE 0 END DESC, title DESC,
                 url DESC NULLS LAST, "user".login DESC NULLS LAST, auto_merge DESC NULLS LAST,
                 created_at DESC NULLS LAST, merged_at DESC NULLS LAST, closed_at DESC NULLS LAST,
                 assignee DESC NULLS LAST, requested_reviewers DESC NULLS LAST
    ) AS rn
    FROM pr_parsed
), cur AS (
    SELECT org, repo, number, state, title, url, "user".login AS author, auto_merge AS merges,
        CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at, u_ts AS updated_at,
        CASE WHEN regexp_full_match(merged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(merged_at AS TIMESTAMPTZ) END AS merged_at, CASE WHEN regexp_full_match(closed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(closed_at AS TIMESTAMPTZ) END AS closed_at,
        assignee, requested_reviewers
    FROM pr_ranked WHERE rn = 1
), per AS (
    SELECT org, repo, author, count(*) AS pulls, count(merged_at) AS merged FROM cur
    WHERE author IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY org, repo ORDER BY pulls DESC, author ASC) AS rank FROM per
)
SELECT org, repo, CAST(rank AS INTEGER) AS rank, author, pulls, merged FROM ranked WHERE rank <= 10
