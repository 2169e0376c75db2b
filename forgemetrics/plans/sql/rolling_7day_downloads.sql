-- Seven-day rolling downloads.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
)
SELECT a.name, a.date, a.downloads, CAST(sum(b.downloads) AS BIGINT) AS sum_7d, sum(b.downloads) / 7.0 AS avg_7d
FROM daily a JOIN daily b ON a.name = b.name AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.name, a.date, a.downloads
