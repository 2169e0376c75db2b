-- Per login: repositories, admin repositories, owners.
SELECT login, count(DISTINCT (owner, repo)) AS repos,
    count(DISTINCT (owner, repo)) FILTER (WHERE role_name = 'admin') AS admin_repos,
    count(DISTINCT owner) AS owners
FROM collaborators GROUP BY login
