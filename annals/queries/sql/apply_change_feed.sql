WITH latest AS (
    FROM ($changes) WHERE greatest(changed_at, received_at) < TIMESTAMP '2018-09-01'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY $last_first) = 1
),
history AS (FROM ($stored) SEMI JOIN latest USING (user_id)),
delivered AS (
    SELECT $profile, day AS date, DATE '2018-08-31' AS run_date, compared
    FROM latest WHERE op != 'D'
),
runs AS (SELECT DATE '2018-08-31' AS day)
FROM ($after_runs)
UNION ALL
FROM user_history ANTI JOIN latest USING (user_id)
