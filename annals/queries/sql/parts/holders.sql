-- Given days(day): the row that holds for each user on each of them.
FROM days JOIN ($usable) ON day BETWEEN eff_dt AND exp_dt
QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY $holding_first) = 1
