-- Per tag: score quantiles.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
), r AS (
    SELECT tag, score, row_number() OVER (PARTITION BY tag ORDER BY score) AS k, count(*) OVER (PARTITION BY tag) AS n FROM qt
)
SELECT tag, count(*) AS questions,
    min(score) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
    min(score) FILTER (WHERE k >= ceil(0.9 * n)) AS p90,
    avg(score) AS mean_score
FROM r GROUP BY tag
