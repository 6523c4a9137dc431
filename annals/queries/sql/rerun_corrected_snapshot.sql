WITH history AS ($stored),
delivered AS (SELECT *, $compared_17 AS compared FROM late_snapshots),
runs AS (SELECT DATE '2018-08-31' AS day)
FROM ($after_runs)
