WITH history AS (SELECT *, $compared_17 AS compared FROM ($migrated) WHERE false),
delivered AS (SELECT *, $compared_17 AS compared FROM ($staged_records)),
runs AS (SELECT DISTINCT run_date AS day FROM ($csv_lines) WHERE run_date IS NOT NULL)
FROM ($after_runs)
