-- Per owner: repositories, stars, forks, top language.
WITH newest AS (
    SELECT owner.login AS o, max(fetched_at) AS f FROM repositories GROUP BY 1
), listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rn
        FROM repositories r JOIN newest n ON r.owner.login = n.o AND r.fetched_at = n.f
    ) WHERE rn = 1
), lang AS (
    SELECT owner.login AS owner, language, count(*) AS n FROM listing WHERE language IS NOT NULL GROUP BY 1, 2
), top AS (
    SELECT owner, language AS top_language FROM (
        SELECT *, row_number() OVER (PARTITION BY owner ORDER BY n DESC, language ASC) AS rn FROM lang
    ) WHERE rn = 1
)
SELECT l.owner, l.repositories, l.stars, l.forks, top.top_language FROM (
    SELECT owner.login AS owner, count(*) AS repositories, sum(stargazers_count) AS stars, sum(forks_count) AS forks
    FROM listing GROUP BY 1
) l LEFT JOIN top USING (owner)
