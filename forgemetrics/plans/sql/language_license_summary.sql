-- Per language and license of the latest listings.
WITH newest AS (
    SELECT owner.login AS o, max(fetched_at) AS f FROM repositories GROUP BY 1
), listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rn
        FROM repositories r JOIN newest n ON r.owner.login = n.o AND r.fetched_at = n.f
    ) WHERE rn = 1
)
SELECT language, license.name AS license, count(*) AS repositories, sum(stargazers_count) AS stars, sum(forks_count) AS forks
FROM listing GROUP BY 1, 2
