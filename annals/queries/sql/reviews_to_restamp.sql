WITH spliced AS ($spliced),
stamped AS (
    SELECT review_id, user_id, written_at, (
        SELECT max(eff_dt) FROM user_history h
        WHERE h.user_id = r.user_id AND r.day BETWEEN eff_dt AND exp_dt
    ) AS old_eff_dt, (
        SELECT max(eff_dt) FROM spliced h
        WHERE h.user_id = r.user_id AND r.day BETWEEN eff_dt AND exp_dt
    ) AS new_eff_dt
    FROM ($dated_reviews) r
)
FROM stamped WHERE old_eff_dt IS DISTINCT FROM new_eff_dt
