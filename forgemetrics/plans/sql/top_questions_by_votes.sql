-- Ten highest-voted questions tagged tidewell.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, question_id ASC) AS INTEGER) AS rank,
    question_id AS id, score, title, link
FROM latest WHERE list_contains(tags, 'tidewell')
ORDER BY score DESC, question_id ASC LIMIT 10
