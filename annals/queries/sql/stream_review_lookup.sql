SELECT review_id, user_id, CASE
    WHEN user_id IS NULL OR written_at IS NULL THEN 'unusable'
    WHEN exp_dt = $open_end THEN 'current'
    WHEN exp_dt IS NOT NULL THEN 'superseded'
    ELSE 'unmatched'
END AS status, eff_dt, exp_dt, name
FROM ($reviews_with_versions)
