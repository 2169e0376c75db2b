-- Per month: active, new and returning contributors.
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
), items AS (
    SELECT author AS person, created_at FROM cur UNION ALL SELECT person, created_at FROM ci
), pm AS (
    SELECT DISTINCT person, CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS month FROM items WHERE person IS NOT NULL AND created_at IS NOT NULL
), firsts AS (SELECT person, min(month) AS f FROM pm GROUP BY 1)
SELECT pm.month, count(*) AS active,
    count(*) FILTER (WHERE pm.month = firsts.f) AS new,
    count(*) FILTER (WHERE prev.person IS NOT NULL) AS returning
FROM pm JOIN firsts USING (person)
LEFT JOIN pm AS prev ON prev.person = pm.person AND prev.month = CAST(pm.month - INTERVAL 1 MONTH AS DATE)
GROUP BY pm.month
