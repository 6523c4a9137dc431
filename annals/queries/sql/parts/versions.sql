-- One usable row per user and start.
FROM ($usable)
QUALIFY row_number() OVER (PARTITION BY user_id, eff_dt ORDER BY $holding_first) = 1
