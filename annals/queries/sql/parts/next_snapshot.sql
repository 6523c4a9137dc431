-- The snapshot of the run that follows the stored history.
FROM ($counted) WHERE run_date = DATE '2018-08-31'
