-- Per requested reviewer: requests, answered ones and median hours to the first review.
WITH happened AS (
    SELECT DISTINCT id, pull_id, event, actor.login AS author, reviewer.login AS asked,
        CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS at_time
    FROM pull_events
), answers AS (
    SELECT q.id, q.asked AS login, q.at_time, min(v.at_time) AS answer
    FROM happened q LEFT JOIN happened v
        ON v.event = 'reviewed' AND v.pull_id = q.pull_id AND v.author = q.asked AND v.at_time >= q.at_time
    WHERE q.event = 'review_requested' AND q.asked IS NOT NULL AND q.at_time IS NOT NULL
    GROUP BY q.id, q.asked, q.at_time, q.pull_id
)
SELECT login, count(*) AS requests, count(answer) AS answered,
    median((epoch_us(answer) - epoch_us(at_time)) / 3.6e9) AS median_hours
FROM answers GROUP BY login
