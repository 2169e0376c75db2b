-- Answer rate and median views by month for tagged questions.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY fetched_at DESC) AS rn FROM questions
    ) WHERE rn = 1
), qtags AS (
    SELECT DISTINCT question_id, unnest(tags) AS tag FROM latest
), qt AS (
    SELECT l.*, t.tag FROM latest l JOIN qtags t USING (question_id)
)
SELECT CAST(date_trunc('month', CAST(timezone('UTC', to_timestamp(creation_date)) AS DATE)) AS DATE) AS month, count(*) AS questions,
    count(*) FILTER (WHERE is_answered) AS answered,
    count(*) FILTER (WHERE is_answered) / count(*) AS answer_rate,
    median(view_count) AS median_views
FROM latest WHERE list_contains(tags, 'tidewell') GROUP BY 1
