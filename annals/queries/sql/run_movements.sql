WITH starts AS (SELECT DISTINCT user_id, eff_dt AS run_date, 1 AS started FROM ($usable)),
ends AS (
    SELECT DISTINCT user_id, exp_dt + 1 AS run_date, 1 AS ended
    FROM ($usable) WHERE exp_dt != $open_end
),
counted AS (
    SELECT run_date, count(*) FILTER (ended IS NULL) AS entered_users,
           count(started + ended) AS changed_users, count(*) FILTER (started IS NULL) AS left_users
    FROM starts FULL JOIN ends USING (user_id, run_date) GROUP BY run_date
)
SELECT *, (sum(entered_users - left_users) OVER (ORDER BY run_date))::BIGINT AS net_users
FROM counted
