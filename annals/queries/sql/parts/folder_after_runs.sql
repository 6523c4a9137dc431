-- Given runs(day): the folder history after merging those deliveries.
WITH history AS (SELECT *, date AS proc_dt, $compared_15 AS compared FROM folder_history),
delivered AS (SELECT *, $compared_15 AS compared FROM ($folder_records))
SELECT $profile, proc_dt AS date, eff_dt, exp_dt FROM ($after_runs)
