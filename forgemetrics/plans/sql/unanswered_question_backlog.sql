-- Per tag: unanswered questions.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
)
SELECT tag, count(*) AS unanswered, count(*) FILTER (WHERE answer_count = 0) AS no_answers,
    to_timestamp(min(creation_date)) AS oldest_created
FROM qt WHERE NOT is_answered GROUP BY tag
