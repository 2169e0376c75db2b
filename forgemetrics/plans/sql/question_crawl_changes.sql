-- Changes between consecutive crawls.
WITH q AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id, fetched_at) AS rn FROM questions
    ) WHERE rn = 1
), d AS (
    SELECT question_id AS id, fetched_at,
        view_count - lag(view_count) OVER w AS views_added,
        answer_count - lag(answer_count) OVER w AS answers_added,
        score - lag(score) OVER w AS score_change,
        (NOT lag(is_answered) OVER w) AND is_answered AS became_answered,
        row_number() OVER w AS k
    FROM q WINDOW w AS (PARTITION BY question_id ORDER BY fetched_at)
)
SELECT id, fetched_at, views_added, answers_added, score_change, became_answered FROM d WHERE k > 1
