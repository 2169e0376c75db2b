-- Pairs of tags used on the same question.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM qtags a JOIN qtags b ON a.question_id = b.question_id AND a.tag < b.tag GROUP BY 1, 2
