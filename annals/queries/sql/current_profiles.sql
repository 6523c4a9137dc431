SELECT $profile, eff_dt, proc_dt
FROM user_history
WHERE user_id IS NOT NULL AND exp_dt = $open_end
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY $holding_first) = 1
