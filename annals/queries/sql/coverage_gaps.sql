WITH rows AS ($usable),
uncovered AS (
    SELECT DISTINCT user_id, exp_dt + 1 AS gap_start FROM rows r
    WHERE NOT EXISTS (
        FROM rows o WHERE o.user_id = r.user_id AND r.exp_dt + 1 BETWEEN o.eff_dt AND o.exp_dt
    )
)
SELECT user_id, gap_start, min(eff_dt) - 1 AS gap_end, (min(eff_dt) - gap_start)::INT AS gap_days
FROM uncovered JOIN rows USING (user_id)
WHERE eff_dt > gap_start
GROUP BY user_id, gap_start
