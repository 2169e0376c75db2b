-- Monthly downloads and growth.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), m AS (
    SELECT name, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(downloads) AS BIGINT) AS downloads FROM daily GROUP BY 1, 2
)
SELECT m.name, m.month, m.downloads, p.downloads AS previous, (m.downloads - p.downloads) / p.downloads AS growth
FROM m LEFT JOIN m p ON p.name = m.name AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
