WITH changes AS (
    FROM ($changes) QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY $last_first) = 1
)
SELECT $profile, day AS eff_dt, coalesce(until::DATE - 1, $open_end) AS exp_dt
FROM ($turning_points)
WHERE op != 'D'
