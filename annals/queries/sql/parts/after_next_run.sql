-- The stored history after the run that follows it.
WITH history AS ($stored), delivered AS ($counted), runs AS (SELECT DATE '2018-08-31' AS day)
FROM ($after_runs)
