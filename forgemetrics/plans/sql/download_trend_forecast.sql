-- Next-week forecast from a 28-day line fit ending 2024-12-31.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), cal AS (
    SELECT CAST(d AS DATE) AS date, CAST(27 - (DATE '2024-12-31' - CAST(d AS DATE)) AS DOUBLE) AS x
    FROM generate_series(DATE '2024-12-04', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
), pk AS (
    SELECT DISTINCT name FROM daily WHERE date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'
), pts AS (
    SELECT pk.name, cal.x, CAST(coalesce(daily.downloads, 0) AS DOUBLE) AS y
    FROM pk CROSS JOIN cal LEFT JOIN daily ON daily.name = pk.name AND daily.date = cal.date
), fit AS (
    SELECT name, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM pts GROUP BY name
)
SELECT name, CAST(DATE '2024-12-31' + CAST(x - 27 AS INTEGER) AS DATE) AS date, greatest(0.0, a + b * x) AS forecast, b AS slope
FROM fit CROSS JOIN (SELECT CAST(unnest(range(28, 35)) AS DOUBLE) AS x)
