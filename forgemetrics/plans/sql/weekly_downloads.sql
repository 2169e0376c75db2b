-- Downloads per package and ISO week.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
)
SELECT name, CAST(date_trunc('week', date) AS DATE) AS week, CAST(sum(downloads) AS BIGINT) AS downloads FROM daily GROUP BY 1, 2
