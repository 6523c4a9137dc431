WITH history AS ($stored), delivered AS ($counted),
runs(day) AS (VALUES (DATE '2018-08-31'), (DATE '2018-09-30'))
SELECT DATE '2018-07-31' AS run_date, count(*) AS total_rows,
       count(*) FILTER (exp_dt = $open_end) AS open_rows, false AS is_current
FROM user_history
UNION ALL
SELECT DATE '2018-08-31', count(*), count(*) FILTER (exp_dt = $open_end), true
FROM ($after_next_run)
UNION ALL
SELECT DATE '2018-09-30', count(*), count(*) FILTER (exp_dt = $open_end), false
FROM ($after_runs)
