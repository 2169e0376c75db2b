-- Daily downloads per package from the log.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
)
SELECT date, downloads, name FROM daily
