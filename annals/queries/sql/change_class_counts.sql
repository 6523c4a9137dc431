WITH classed AS (
    SELECT run_date, CASE
        WHEN later IS NULL THEN 'missing'
        WHEN later.compared IS NOT DISTINCT FROM earlier.compared THEN 'unchanged'
        WHEN earlier IS NOT NULL THEN 'changed'
        WHEN run_date > min(run_date) OVER (PARTITION BY user_id) THEN 'returned'
        ELSE 'new'
    END AS class
    FROM ($snapshot_pairs)
)
SELECT run_date,
       count(*) FILTER (class = 'new') AS new_users,
       count(*) FILTER (class = 'returned') AS returned_users,
       count(*) FILTER (class = 'changed') AS changed_users,
       count(*) FILTER (class = 'unchanged') AS unchanged_users,
       count(*) FILTER (class = 'missing') AS missing_users
FROM ($steps) LEFT JOIN classed USING (run_date)
GROUP BY run_date
