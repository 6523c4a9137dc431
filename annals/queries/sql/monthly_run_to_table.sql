WITH history AS (SELECT *, $compared_17 AS compared FROM ($migrated)),
delivered AS (SELECT *, $compared_17 AS compared FROM ($table_records)),
runs AS (SELECT DATE '2018-08-31' AS day)
FROM ($after_runs)
