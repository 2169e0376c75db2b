-- Latest recent-downloads report per package.
SELECT last_day, last_week, last_month, package AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY package ORDER BY fetched_at DESC) AS rn FROM recent_reports
) WHERE rn = 1
