WITH RECURSIVE offered AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS step,
           list_distinct(list(user_id)) AS users
    FROM user_snapshots WHERE run_date > DATE '2018-07-31' GROUP BY run_date
),
chain(step, run_date, open_users, snapshot_users, missing_users, open_after) AS (
    SELECT 0::BIGINT, NULL::DATE, 0::BIGINT, 0::BIGINT, 0::BIGINT,
           coalesce(list_distinct(list(user_id)), [])
    FROM user_history WHERE exp_dt = $open_end
    UNION ALL
    SELECT o.step, o.run_date, len(open_after), len(users),
           len(open_after) - len(list_intersect(open_after, users)) AS absent,
           IF(10 * absent <= len(open_after), users, open_after)
    FROM chain c JOIN offered o ON o.step = c.step + 1
)
SELECT run_date, open_users, snapshot_users, missing_users,
       10 * missing_users <= open_users AS accepted
FROM chain WHERE step > 0
