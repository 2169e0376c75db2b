-- Per repository of the latest listings: popularity, and activity in the 90 days before 2025.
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
), is_checked AS (
    SELECT org, repo, fetched_at, record,
        CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN
            json_type(record, '$.number') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(record, '$.number') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
            AND NOT list_contains(json_keys(record), 'pull_request')
        END AS is_issue
    FROM issue_feed
), is_fields AS (
    SELECT org, repo, fetched_at, record,
        CAST(json_extract(record, '$.number') AS INTEGER) AS number,
        json_extract_string(record, '$.state') AS state,
        json_extract_string(record, '$.title') AS title,
        json_extract_string(record, '$.user.login') AS person,
        CASE WHEN regexp_full_match(json_extract_string(record, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(json_extract_string(record, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
        CASE WHEN regexp_full_match(json_extract_string(record, '$.updated_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(json_extract_string(record, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at,
        CASE WHEN regexp_full_match(json_extract_string(record, '$.closed_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(json_extract_string(record, '$.closed_at') AS TIMESTAMPTZ) END AS closed_at,
        TRY_CAST(json_extract(record, '$.reactions.total_count') AS BIGINT) AS reactions,
        CASE WHEN json_type(record, '$.labels') = 'ARRAY'
             THEN json_extract_string(record, '$.labels[*].name') END AS label_names
    FROM is_checked WHERE is_issue
), ci AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY org, repo, number ORDER BY fetched_at DESC, updated_at DESC NULLS LAST, record DESC
        ) AS rn FROM is_fields
    ) WHERE rn = 1
), newest AS (
    SELECT owner.login AS o, max(fetched_at) AS f FROM repositories GROUP BY 1
), listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rn
        FROM repositories r JOIN newest n ON r.owner.login = n.o AND r.fetched_at = n.f
    ) WHERE rn = 1
), members AS (
    SELECT owner, repo, count(DISTINCT login) AS n FROM collaborators GROUP BY ALL
), pulls AS (
    SELECT org, repo, count(*) FILTER (WHERE created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY AND TIMESTAMPTZ '2024-12-31 23:59:59.999999+00') AS opened,
        count(*) FILTER (WHERE merged_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY AND TIMESTAMPTZ '2024-12-31 23:59:59.999999+00') AS merged
    FROM cur GROUP BY ALL
), found AS (
    SELECT org, repo, count(*) FILTER (WHERE created_at BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY AND TIMESTAMPTZ '2024-12-31 23:59:59.999999+00') AS opened FROM ci GROUP BY ALL
)
SELECT l.id, l.full_name, l.stargazers_count AS stars, l.forks_count AS forks, l.open_issues AS open_issues_count,
    coalesce(m.n, 0) AS collaborators, coalesce(p.opened, 0) AS pulls_opened_90d,
    coalesce(p.merged, 0) AS pulls_merged_90d, coalesce(i.opened, 0) AS issues_opened_90d
FROM listing l
LEFT JOIN members m ON m.owner = l.owner.login AND m.repo = l.name
LEFT JOIN pulls p ON p.org = l.owner.login AND p.repo = l.name
LEFT JOIN found i ON i.org = l.owner.login AND i.repo = l.name
