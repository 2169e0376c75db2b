-- Issue feed rows whose record is not a readable issue or pull request, with the reason.
WITH checked AS (
    SELECT *,
        CASE WHEN json_valid(record) THEN json_type(record) END AS top_type,
        CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN
            json_type(record, '$.number') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(record, '$.number') AS BIGINT) BETWEEN -2147483648 AND 2147483647
            AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
        END AS has_ids
    FROM issue_feed
)
SELECT org, repo, fetched_at, page, pos, record,
    CASE WHEN top_type IS DISTINCT FROM 'OBJECT' THEN 'malformed' ELSE 'not_a_record' END AS reason
FROM checked
WHERE top_type IS DISTINCT FROM 'OBJECT' OR NOT coalesce(has_ids, false)
