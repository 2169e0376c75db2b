-- Latest repository listings with sorted distinct collaborators.
WITH newest AS (
    SELECT owner.login AS o, max(fetched_at) AS f FROM repositories GROUP BY 1
), listing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY r.fetched_at DESC) AS rn
        FROM repositories r JOIN newest n ON r.owner.login = n.o AND r.fetched_at = n.f
    ) WHERE rn = 1
), c AS (
    SELECT owner, repo, list_sort(list(DISTINCT login)) AS collaborators FROM collaborators GROUP BY 1, 2
)
SELECT l.id, l.owner.login AS owner, l.owner.id AS owner_id, l.name, l.full_name, l.description,
    l.stargazers_count, l.watchers_count, l.open_issues AS open_issues_count, l.forks_count, l.size, l.language,
    l.license.name AS license, CASE WHEN regexp_full_match(l.updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z') THEN TRY_CAST(l.updated_at AS TIMESTAMPTZ) END AS updated,
    coalesce(c.collaborators, CAST([] AS VARCHAR[])) AS collaborators
FROM listing l LEFT JOIN c ON c.owner = l.owner.login AND c.repo = l.name
