-- Downloads in the 1, 7 and 30 days ending 2024-12-31.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), a AS (
    SELECT name, downloads, DATE '2024-12-31' - date AS age FROM daily
)
SELECT CAST(coalesce(sum(downloads) FILTER (WHERE age BETWEEN 0 AND 0), 0) AS BIGINT) AS last_day,
    CAST(coalesce(sum(downloads) FILTER (WHERE age BETWEEN 0 AND 6), 0) AS BIGINT) AS last_week,
    CAST(coalesce(sum(downloads) FILTER (WHERE age BETWEEN 0 AND 29), 0) AS BIGINT) AS last_month,
    name
FROM a GROUP BY name
