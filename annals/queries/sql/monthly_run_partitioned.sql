WITH history AS ($stored), delivered AS ($counted),
runs(day) AS (VALUES (DATE '2018-08-31'), (DATE '2018-09-30'))
FROM ($after_runs)
