WITH cohorts AS (SELECT user_id, last_day(min(eff_dt)) AS cohort FROM ($usable) GROUP BY user_id),
months AS (
    SELECT *, last_day(unnest(
        generate_series(date_trunc('month', cohort), DATE '2018-07-31', INTERVAL 1 MONTH)
    )) AS month_end
    FROM cohorts
)
SELECT cohort, month_end, count(DISTINCT m.user_id) AS cohort_users,
       count(DISTINCT h.user_id) AS present_users, present_users / cohort_users AS retention
FROM months m
LEFT JOIN user_history h ON h.user_id = m.user_id AND month_end BETWEEN eff_dt AND exp_dt
GROUP BY cohort, month_end
