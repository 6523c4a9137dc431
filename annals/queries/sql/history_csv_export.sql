SELECT nullif(user_id, '') AS user_id, nullif(name, '') AS name, member_since, useful,
       nullif(elite, '') AS elite, average_stars, eff_dt, exp_dt
FROM user_history
