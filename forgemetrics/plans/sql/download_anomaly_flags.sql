-- Days far above the previous four weeks.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), daily AS (
    SELECT project AS name, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS downloads FROM counted GROUP BY 1, 2
), firsts AS (
    SELECT name, min(date) AS f FROM daily GROUP BY 1
), base AS (
    SELECT a.name, a.date, a.downloads,
        coalesce(sum(b.downloads), 0) / 28.0 AS m,
        coalesce(sum(b.downloads * b.downloads), 0) / 28.0 AS m2
    FROM daily a LEFT JOIN daily b ON a.name = b.name AND b.date BETWEEN a.date - 28 AND a.date - 1
    GROUP BY a.name, a.date, a.downloads
)
SELECT base.name, base.date, base.downloads, m AS baseline_mean, sqrt(greatest(m2 - m * m, 0)) AS baseline_std
FROM base JOIN firsts USING (name)
WHERE base.date - firsts.f >= 28 AND downloads >= 10 AND downloads > m + 3 * sqrt(greatest(m2 - m * m, 0))
