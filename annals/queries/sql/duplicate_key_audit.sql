SELECT run_date, user_id, count(*) AS row_count, count(DISTINCT s) AS distinct_rows,
       count(DISTINCT $compared_17) AS distinct_tracked
FROM user_snapshots s
WHERE user_id IS NOT NULL
GROUP BY run_date, user_id
HAVING count(*) > 1
