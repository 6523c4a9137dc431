-- Given delivered: the stored history after all runs that follow it.
WITH history AS ($stored),
runs AS (SELECT DISTINCT run_date AS day FROM user_snapshots WHERE run_date > DATE '2018-07-31')
FROM ($after_runs)
