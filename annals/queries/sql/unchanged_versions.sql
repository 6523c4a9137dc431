SELECT h.* EXCLUDE (compared)
FROM ($stored) h JOIN ($next_snapshot) s ON h.user_id = s.user_id
WHERE exp_dt = $open_end AND h.compared IS NOT DISTINCT FROM s.compared
