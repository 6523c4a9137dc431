-- Given history and delivered, both with compared, and runs(day): the history after those runs.
-- A version ends before the first later run whose snapshot doesn't confirm it.
WITH snapshots AS (FROM delivered WHERE $counting_row),
steps AS (SELECT day, lag(day, 1, DATE '0001-01-01') OVER (ORDER BY day) AS previous FROM runs),
states AS (
    SELECT $profile, eff_dt, proc_dt, compared, DATE '0001-01-01' AS seen_on, true AS is_stored
    FROM history WHERE exp_dt = $open_end
    UNION ALL
    SELECT $profile, run_date, date, compared, run_date, false
    FROM snapshots WHERE run_date IN (FROM runs)
),
opened AS (
    FROM states v
    WHERE is_stored OR NOT EXISTS (
        FROM states p JOIN steps ON p.seen_on = steps.previous
        WHERE steps.day = v.seen_on AND p.user_id = v.user_id
          AND p.compared IS NOT DISTINCT FROM v.compared
    )
)
SELECT $profile, eff_dt, exp_dt, proc_dt FROM history WHERE exp_dt != $open_end
UNION ALL
SELECT $profile, eff_dt, coalesce((
    SELECT min(day) - 1 FROM runs
    WHERE day > v.seen_on AND NOT EXISTS (
        FROM states c
        WHERE c.seen_on = day AND c.user_id = v.user_id
          AND c.compared IS NOT DISTINCT FROM v.compared
    )
), $open_end), proc_dt
FROM opened v
