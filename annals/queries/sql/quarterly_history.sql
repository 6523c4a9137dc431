WITH days AS (
    SELECT last_day(month) AS day
    FROM generate_series(DATE '2017-03-01', DATE '2018-06-01', INTERVAL 3 MONTH) t(month)
),
runs AS (FROM days),
history AS (FROM ($stored) WHERE false),
delivered AS (SELECT $profile, compared, proc_dt AS date, day AS run_date FROM ($holders))
FROM ($after_runs)
