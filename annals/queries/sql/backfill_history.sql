WITH history AS (FROM ($stored) WHERE false), delivered AS ($counted),
runs AS (SELECT DISTINCT run_date AS day FROM user_snapshots)
FROM ($after_runs)
