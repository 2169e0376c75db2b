-- Latest listed repositories without collaborators.
WITH newest AS (
    SELECT owner.login AS o, max(fetched_at) AS f FROM repositories GROUP BY 1
), listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rn
        FROM repositories r JOIN newest n ON r.owner.login = n.o AND r.fetched_at = n.f
    ) WHERE rn = 1
)
SELECT id, full_name, stargazers_count FROM listing l
WHERE NOT EXISTS (SELECT 1 FROM collaborators c WHERE c.owner = l.owner.login AND c.repo = l.name)
