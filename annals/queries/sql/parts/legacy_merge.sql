-- The next run under the old rules, by the differences and nulls of each pair.
WITH old AS (FROM ($stored) WHERE exp_dt = $open_end),
new AS (
    SELECT $profile, run_date AS eff_dt, $open_end AS exp_dt, date AS proc_dt,
           $compared_17 AS compared
    FROM user_snapshots WHERE run_date = DATE '2018-08-31'
),
pairs AS (
    SELECT h, s, h.eff_dt IS NOT NULL AS has_old, s.eff_dt IS NOT NULL AS has_new,
           [h.compared[i] = s.compared[i] FOR i IN range(1, 18)] AS tests
    FROM old h FULL JOIN new s ON h.user_id = s.user_id
)
SELECT * EXCLUDE (compared)
       REPLACE (IF(branch = 'closed', DATE '2018-08-30', exp_dt) AS exp_dt)
FROM (
    SELECT *, 'carried' AS branch FROM ($stored) WHERE exp_dt != $open_end
    UNION ALL
    SELECT h.*, 'unchanged' FROM pairs WHERE len([t FOR t IN tests IF t]) = 17
    UNION ALL
    SELECT s.*, 'opened' FROM pairs WHERE has_new AND (NOT has_old OR list_contains(tests, false))
    UNION ALL
    SELECT h.*, 'closed' FROM pairs
    WHERE has_old AND (NOT has_new OR list_contains(tests, false) OR h.name != s.name)
)
