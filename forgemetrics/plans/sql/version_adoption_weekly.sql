-- Weekly downloads and share per version.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), c AS (
    SELECT project AS name, CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week, version, count(*) AS downloads FROM counted GROUP BY ALL
)
SELECT *, downloads / sum(downloads) OVER (PARTITION BY name, week) AS share FROM c
