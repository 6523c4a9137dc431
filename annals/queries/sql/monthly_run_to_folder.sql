WITH runs AS (SELECT DATE '2018-08-31' AS day) FROM ($folder_after_runs)
