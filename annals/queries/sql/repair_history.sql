SELECT * EXCLUDE (compared)
       REPLACE (
           least(exp_dt, lead(eff_dt) OVER (PARTITION BY user_id ORDER BY eff_dt) - 1) AS exp_dt
       )
FROM ($versions)
