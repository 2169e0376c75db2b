-- One current row per question.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
)
SELECT question_id AS id, tags, is_answered, view_count, answer_count, score,
    to_timestamp(last_activity_date) AS last_activity_at, to_timestamp(creation_date) AS created_at,
    link, title, owner.user_id AS owner_id, owner.display_name AS owner_name, fetched_at
FROM latest
