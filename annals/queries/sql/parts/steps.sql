-- Each run date of the snapshots with the one before it.
SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous
FROM (SELECT DISTINCT run_date FROM user_snapshots)
