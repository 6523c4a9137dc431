WITH runs AS (SELECT DISTINCT run_date AS day FROM ($csv_lines) WHERE run_date > DATE '2018-07-31')
FROM ($folder_after_runs)
