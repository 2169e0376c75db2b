-- The repositories as of each of the last three listings: per owner the rows of its latest
-- listing up to then.
WITH runs AS (
    SELECT DISTINCT fetched_at AS version FROM repositories ORDER BY version DESC LIMIT 3
), latest AS (
    SELECT version, owner.login AS owner, max(fetched_at) AS fetched_at
    FROM runs JOIN repositories ON fetched_at <= version
    GROUP BY version, owner.login
)
SELECT DISTINCT l.version, r.id, l.owner, r.full_name, r.description, r.language, r.license.name AS license,
    r.stargazers_count, r.forks_count
FROM latest l JOIN repositories r ON r.owner.login IS NOT DISTINCT FROM l.owner AND r.fetched_at = l.fetched_at
