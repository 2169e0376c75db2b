-- Stars per listing and change since the previous listing.
WITH r AS (
    SELECT DISTINCT id, fetched_at, stargazers_count AS stars FROM repositories
)
SELECT id, fetched_at, stars, stars - lag(stars) OVER (PARTITION BY id ORDER BY fetched_at) AS change FROM r
