-- Pairs of repositories sharing collaborators.
WITH m AS (
    SELECT DISTINCT owner || '/' || repo AS r, login FROM collaborators
)
SELECT a.r AS repo_a, b.r AS repo_b, count(*) AS shared
FROM m a JOIN m b ON a.login = b.login AND a.r < b.r GROUP BY 1, 2
