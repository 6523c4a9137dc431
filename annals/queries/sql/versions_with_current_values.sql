WITH versions AS ($versions),
in_force AS (
    FROM versions WHERE exp_dt = $open_end
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY eff_dt DESC) = 1
)
SELECT v.user_id, v.eff_dt, v.exp_dt,
       v.fans, c.fans AS current_fans, (
           SELECT p.fans FROM versions p
           WHERE p.user_id = v.user_id AND p.eff_dt < v.eff_dt AND p.fans IS DISTINCT FROM v.fans
           ORDER BY p.eff_dt DESC LIMIT 1
       ) AS previous_fans,
       v.average_stars, c.average_stars AS current_average_stars, (
           SELECT p.average_stars FROM versions p
           WHERE p.user_id = v.user_id AND p.eff_dt < v.eff_dt
             AND p.average_stars IS DISTINCT FROM v.average_stars
           ORDER BY p.eff_dt DESC LIMIT 1
       ) AS previous_average_stars
FROM versions v LEFT JOIN in_force c ON v.user_id = c.user_id
