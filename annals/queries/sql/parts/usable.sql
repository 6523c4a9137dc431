-- The history rows that have a user and cover a day.
FROM ($stored) WHERE user_id IS NOT NULL AND eff_dt <= exp_dt
