-- Per repository: open issues by age band at 2025-01-01.
WITH is_checked AS (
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
), a AS (
    SELECT org, repo, (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(created_at)) / 86400000000.0 AS age
    FROM ci WHERE state = 'open'
)
SELECT org, repo, count(*) AS open_issues,
    count(*) FILTER (WHERE age < 7) AS under_7,
    count(*) FILTER (WHERE age >= 7 AND age < 30) AS d7_to_30,
    count(*) FILTER (WHERE age >= 30 AND age < 90) AS d30_to_90,
    count(*) FILTER (WHERE age >= 90 AND age < 365) AS d90_to_365,
    count(*) FILTER (WHERE age >= 365) AS over_365
FROM a GROUP BY org, repo
