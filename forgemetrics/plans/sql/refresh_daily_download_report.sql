-- Latest daily report per package, mirrors included, totals removed.
WITH newest AS (
    SELECT package, max(fetched_at) AS f FROM daily_reports GROUP BY 1
)
SELECT CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.date AS DATE) END AS date,
    r.downloads, r.package AS name
FROM daily_reports r JOIN newest n ON r.package = n.package AND r.fetched_at = n.f
WHERE r.category IS DISTINCT FROM 'Total' AND r.category IS DISTINCT FROM 'without_mirrors'
