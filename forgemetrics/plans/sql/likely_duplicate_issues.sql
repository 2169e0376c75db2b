-- Each open issue with the most similar earlier issue of its repository, by title words.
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
), titled AS (
    SELECT org, repo, number, state, title,
        list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM ranked WHERE rn = 1
), pairs AS (
    SELECT a.org, a.repo, a.number, a.title, b.number AS other,
        len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
    FROM titled a JOIN titled b ON a.org = b.org AND a.repo = b.repo AND b.number < a.number
    WHERE a.state = 'open' AND len(a.words) > 0 AND len(b.words) > 0
), placed AS (
    SELECT *, shared / (total - shared) AS similarity,
        row_number() OVER (PARTITION BY org, repo, number ORDER BY shared / (total - shared) DESC, other) AS place
    FROM pairs
)
SELECT org, repo, number, title, other AS duplicate_of, similarity
FROM placed WHERE place = 1 AND similarity >= 0.5
