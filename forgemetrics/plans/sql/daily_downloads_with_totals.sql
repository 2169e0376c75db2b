-- Daily downloads plus a Total row per package.
WITH d AS (
    SELECT DISTINCT * FROM download_events
)
SELECT project AS name, 'daily' AS category, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM d GROUP BY 1, 3
UNION ALL
SELECT project, 'Total', NULL, count(*) FROM d GROUP BY 1
