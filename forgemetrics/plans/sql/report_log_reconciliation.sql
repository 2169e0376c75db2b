-- Reported daily downloads against the log.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), newest AS (
    SELECT package, max(fetched_at) AS f FROM daily_reports GROUP BY 1
), rep AS (
    SELECT r.package, TRY_CAST(r.date AS DATE) AS date, r.downloads FROM daily_reports r
    JOIN newest n ON r.package = n.package AND r.fetched_at = n.f
    WHERE r.category = 'with_mirrors' AND regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), reported AS (
    SELECT package, date, sum(downloads) AS reported FROM rep WHERE date IS NOT NULL GROUP BY 1, 2
), cov AS (
    SELECT package, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM reported GROUP BY 1
)
SELECT cov.package, cov.date, CAST(reported.reported AS BIGINT) AS reported, coalesce(daily.downloads, 0) AS logged,
    coalesce(daily.downloads, 0) - reported.reported AS diff
FROM cov LEFT JOIN reported USING (package, date)
LEFT JOIN daily ON daily.name = cov.package AND daily.date = cov.date
