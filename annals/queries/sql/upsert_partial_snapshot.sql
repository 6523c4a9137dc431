WITH delivered AS (FROM ($counted) WHERE run_date = DATE '2018-11-30'),
history AS (FROM ($stored) SEMI JOIN delivered USING (user_id)),
runs AS (SELECT DATE '2018-11-30' AS day)
FROM ($after_runs)
UNION ALL
FROM user_history ANTI JOIN delivered USING (user_id)
