-- Open pull requests with reviewers who have not reviewed since they were last asked.
WITH pulls AS (
    -- Current pull request per (org, repo, number), flattened to the published columns.
    WITH parsed AS (
        SELECT *,
            CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(updated_at AS TIMESTAMPTZ) END AS u_ts
        FROM pull_requests
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY org, repo, number
            ORDER BY fetched_at DESC, u_ts DESC NULLS LAST,
                     CASE state WHEN 'closed' THEN 2 WHEN 'open' THEN 1 ELSE 0 END DESC, title DESC,
                     -- remaining ties: greatest values first, nulls lowest
                     url DESC NULLS LAST, "user".login DESC NULLS LAST, auto_merge DESC NULLS LAST,
                     created_at DESC NULLS LAST, merged_at DESC NULLS LAST, closed_at DESC NULLS LAST,
                     assignee DESC NULLS LAST, requested_reviewers DESC NULLS LAST
        ) AS rn
        FROM parsed
    )
    SELECT org, repo, number, state, title, url, "user".login AS author, auto_merge AS merges,
        CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
        u_ts AS updated_at,
        CASE WHEN regexp_full_match(merged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(merged_at AS TIMESTAMPTZ) END AS merged_at,
        CASE WHEN regexp_full_match(closed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(closed_at AS TIMESTAMPTZ) END AS closed_at,
        assignee, requested_reviewers, draft
    FROM ranked WHERE rn = 1
), steps AS (
    SELECT pull_id, event = 'review_requested' AS asked,
        CASE event WHEN 'review_requested' THEN reviewer.login WHEN 'reviewed' THEN actor.login END AS login,
        CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS at_time
    FROM pull_events
), ids AS (
    SELECT DISTINCT id, org, repo, number FROM pull_requests
), latest AS (
    SELECT org, repo, number, login,
        max(at_time) FILTER (WHERE asked) AS request, max(at_time) FILTER (WHERE NOT asked) AS review
    FROM steps JOIN ids ON pull_id = id
    WHERE login IS NOT NULL AND at_time IS NOT NULL
    GROUP BY ALL
)
SELECT p.org, p.repo, p.number, any_value(p.title) AS title, any_value(p.url) AS url, any_value(p.author) AS author,
    list_sort(list(login)) AS awaited, min(request) AS waiting_since
FROM pulls p JOIN latest l ON p.org = l.org AND p.repo = l.repo AND p.number = l.number
WHERE p.state = 'open' AND NOT p.draft AND request IS NOT NULL AND (review IS NULL OR review < request)
GROUP BY p.org, p.repo, p.number
