-- Per repository: issues, those answered by someone else and median hours to the first answer.
WITH issues AS (
    -- Current issue per (org, repo, number) from valid, non-pull-request feed records.
    WITH checked AS (
        SELECT org, repo, fetched_at, record,
            CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN
                json_type(record, '$.number') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract(record, '$.number') AS BIGINT) BETWEEN -2147483648 AND 2147483647
                AND json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
                AND NOT list_contains(json_keys(record), 'pull_request')
            END AS is_issue
        FROM issue_feed
    ), valid AS (
        SELECT org, repo, fetched_at, record FROM checked WHERE is_issue
    ), fields AS (
        SELECT org, repo, fetched_at, record,
            CAST(json_extract(record, '$.number') AS INTEGER) AS number,
            json_extract_string(record, '$.state') AS state,
            json_extract_string(record, '$.html_url') AS url,
            CAST(json_extract(record, '$.id') AS BIGINT) AS id,
            json_extract_string(record, '$.title') AS title,
            json_extract_string(record, '$.created_at') AS c_txt,
            json_extract_string(record, '$.updated_at') AS u_txt,
            json_extract_string(record, '$.user.login') AS "user",
            json_extract_string(record, '$.user.html_url') AS user_url,
            TRY_CAST(json_extract(record, '$.reactions.total_count') AS BIGINT) AS total_reactions
        FROM valid
    ), typed AS (
        SELECT *,
            CASE WHEN regexp_full_match(c_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(c_txt AS TIMESTAMPTZ) END AS created_at,
            CASE WHEN regexp_full_match(u_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(u_txt AS TIMESTAMPTZ) END AS updated_at
        FROM fields
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY org, repo, number ORDER BY fetched_at DESC, updated_at DESC NULLS LAST, record DESC
        ) AS rn
        FROM typed
    )
    SELECT org, repo, number, state, url, id, title, created_at, updated_at, "user", user_url, total_reactions
    FROM ranked WHERE rn = 1
), said AS (
    SELECT issue_id, "user".login AS login, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS at_time
    FROM issue_comments
), firsts AS (
    SELECT i.org, i.repo, i.number, i.created_at, min(c.at_time) AS answer
    FROM issues i LEFT JOIN said c
        ON c.issue_id = i.id AND c.at_time >= i.created_at AND c.login IS NOT NULL AND c.login IS DISTINCT FROM i."user"
    WHERE i.created_at IS NOT NULL
    GROUP BY ALL
)
SELECT org, repo, count(*) AS issues, count(answer) AS responded,
    median((epoch_us(answer) - epoch_us(created_at)) / 3.6e9) AS median_hours
FROM firsts GROUP BY org, repo
