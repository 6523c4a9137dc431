WITH parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(run_arg, '[0-9]{8}') AND run_arg BETWEEN '19000101' AND '20991230'
        THEN try_strptime(run_arg, '%Y%m%d')::DATE
    END AS eff_dt
    FROM run_requests
),
sized AS (
    SELECT *, CASE WHEN eff_dt IS NOT NULL
        THEN (SELECT count(*) FROM user_snapshots WHERE run_date = eff_dt)
    END AS snapshot_rows
    FROM parsed
),
compared AS (
    SELECT *, (
        SELECT max(e.eff_dt) FROM sized e
        WHERE e.snapshot_rows > 0
          AND (e.submitted_at, e.request_id) < (r.submitted_at, r.request_id)
    ) AS latest
    FROM sized r
)
SELECT request_id, eff_dt, eff_dt - 1 AS close_dt, snapshot_rows, CASE
    WHEN eff_dt IS NULL THEN 'invalid'
    WHEN snapshot_rows = 0 THEN 'no_input'
    WHEN eff_dt > latest THEN 'monthly_run'
    WHEN eff_dt = latest THEN 'rerun'
    WHEN eff_dt < latest THEN 'out_of_order'
    ELSE 'first_run'
END AS status
FROM compared
