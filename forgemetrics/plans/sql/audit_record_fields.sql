-- Per month and declared field: how many complete records that aren't pull requests lack it,
-- hold null, or hold another type.
WITH checked AS (
    SELECT CAST(date_trunc('month', fetched_at AT TIME ZONE 'UTC') AS DATE) AS month, record
    FROM issue_feed
    WHERE CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT'
        THEN NOT list_contains(json_keys(record), 'pull_request') ELSE false END
), declared(field, parent, kind) AS (
    VALUES ('number', NULL, 'int'), ('id', NULL, 'long'), ('state', NULL, 'text'), ('html_url', NULL, 'text'),
        ('title', NULL, 'text'), ('created_at', NULL, 'text'), ('updated_at', NULL, 'text'),
        ('user.login', 'user', 'text'), ('user.html_url', 'user', 'text'), ('reactions.total_count', 'reactions', 'long')
), held AS (
    SELECT month, field, kind, json_extract(record, '$.' || field) AS value,
        json_type(record, '$.' || field) AS type,
        CASE WHEN parent IS NULL THEN 'OBJECT' ELSE json_type(record, '$.' || parent) END AS parent_type
    FROM checked, declared
), states AS (
    SELECT month, field, CASE
        WHEN parent_type IS NULL THEN 'absent'
        WHEN parent_type = 'NULL' THEN 'null'
        WHEN parent_type <> 'OBJECT' THEN 'misfit'
        WHEN type IS NULL THEN 'absent'
        WHEN type = 'NULL' THEN 'null'
        WHEN kind = 'text' AND type = 'VARCHAR' THEN 'fits'
        WHEN kind = 'long' AND type IN ('BIGINT', 'UBIGINT') THEN 'fits'
        WHEN kind = 'int' AND type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(value AS INTEGER) IS NOT NULL THEN 'fits'
        ELSE 'misfit' END AS state
    FROM held
)
SELECT month, field, count(*) AS records, count(*) FILTER (state = 'absent') AS absent,
    count(*) FILTER (state = 'null') AS nulls, count(*) FILTER (state = 'misfit') AS misfits
FROM states
GROUP BY month, field
