SELECT eff_dt, (row_number() OVER (PARTITION BY eff_dt ORDER BY gain DESC, user_id))::INT AS place,
       user_id, gain
FROM (
    SELECT *, useful::BIGINT - lag(useful) OVER (PARTITION BY user_id ORDER BY eff_dt) AS gain
    FROM ($versions)
)
WHERE gain > 0
QUALIFY place <= 10
