SELECT $profile, run_date AS eff_dt, $open_end AS exp_dt, date AS proc_dt, CASE
    WHEN user_id IN (SELECT user_id FROM user_history h WHERE h.exp_dt = $open_end) THEN 'changed'
    WHEN user_id IN (SELECT user_id FROM user_history) THEN 'returned'
    ELSE 'new'
END AS reason
FROM ($next_snapshot) s
WHERE NOT EXISTS (
    FROM ($stored) h
    WHERE h.user_id = s.user_id AND h.exp_dt = $open_end
      AND h.compared IS NOT DISTINCT FROM s.compared
)
