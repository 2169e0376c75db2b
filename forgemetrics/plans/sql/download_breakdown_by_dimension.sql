-- Monthly downloads by dimension with shares.
WITH counted AS (
    SELECT DISTINCT * FROM download_events WHERE ts IS NOT NULL
), e AS (
    SELECT project AS name, CAST(date_trunc('month', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS month,
        CASE WHEN length(python) - length(replace(python, '.', '')) >= 2
             THEN split_part(python, '.', 1) || '.' || split_part(python, '.', 2) ELSE python END AS py,
        installer.name AS inst, system, country_code
    FROM counted
), s AS (
    SELECT name, month, 'python_minor' AS dimension, py AS value FROM e
    UNION ALL SELECT name, month, 'installer', inst FROM e
    UNION ALL SELECT name, month, 'system', system FROM e
    UNION ALL SELECT name, month, 'country_code', country_code FROM e
), c AS (SELECT name, month, dimension, value, count(*) AS downloads FROM s GROUP BY ALL)
SELECT *, downloads / sum(downloads) OVER (PARTITION BY name, month, dimension) AS share FROM c
