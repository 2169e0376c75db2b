-- Missing days and Total mismatches of fetched daily reports.
WITH r AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d
    FROM daily_reports
), a AS (
    SELECT package, fetched_at, count(DISTINCT d) AS days,
        coalesce(max(d) - min(d) + 1, 0) AS expected_days,
        CAST(sum(downloads) FILTER (WHERE category IS NOT DISTINCT FROM 'Total') AS BIGINT) AS total_reported,
        CAST(sum(downloads) FILTER (WHERE category IS DISTINCT FROM 'Total') AS BIGINT) AS sum_of_rows
    FROM r GROUP BY 1, 2
)
SELECT package, fetched_at, days, CAST(expected_days AS BIGINT) AS expected_days,
    CAST(expected_days - days AS BIGINT) AS missing_days, total_reported, sum_of_rows,
    coalesce(total_reported = sum_of_rows, false) AS total_matches
FROM a
