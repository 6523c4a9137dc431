-- The stored history with the snapshot of the skipped run spliced in.
WITH late AS (
    SELECT *, $compared_17 AS compared FROM late_snapshots
    WHERE run_date = DATE '2018-03-31' AND $counting_row
),
judged AS (
    SELECT h.*, DATE '2018-03-31' BETWEEN eff_dt AND exp_dt AS covering,
           h.compared IS NOT DISTINCT FROM s.compared AS confirmed
    FROM ($stored) h LEFT JOIN late s ON h.user_id = s.user_id
)
SELECT $profile, eff_dt, exp_dt, proc_dt FROM judged WHERE confirmed OR NOT covering
UNION ALL
SELECT $profile, eff_dt, DATE '2018-03-30', proc_dt
FROM judged WHERE covering AND NOT confirmed AND eff_dt <= DATE '2018-03-30'
UNION ALL
SELECT $profile, DATE '2018-04-30', exp_dt, proc_dt
FROM judged WHERE covering AND NOT confirmed AND exp_dt >= DATE '2018-04-30'
UNION ALL
SELECT $profile, run_date, DATE '2018-04-29', date
FROM late ANTI JOIN (FROM judged WHERE covering AND confirmed) USING (user_id)
