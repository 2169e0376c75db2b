-- Daily downloads without mirror traffic.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
)
SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads
FROM counted WHERE is_mirror IS DISTINCT FROM true GROUP BY 1, 2
