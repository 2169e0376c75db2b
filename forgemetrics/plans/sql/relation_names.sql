-- Published relation names per repository and whether they collide within the org.
WITH pairs AS (
    SELECT DISTINCT org, repo FROM (SELECT org, repo FROM pull_requests UNION ALL SELECT org, repo FROM issue_feed)
), based AS (
    SELECT org, repo, regexp_replace(lower(repo), '[^a-z0-9_]', '_', 'g') AS base FROM pairs
)
SELECT org, repo, base || '_complete_pulls' AS pulls_relation, base || '_complete_issues' AS issues_relation,
    count(*) OVER (PARTITION BY org, base) > 1 AS collides
FROM based
