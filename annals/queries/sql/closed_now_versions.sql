SELECT h.* EXCLUDE (compared) REPLACE (DATE '2018-08-30' AS exp_dt),
       IF(s.user_id IS NULL, 'missing', 'changed') AS reason
FROM ($stored) h LEFT JOIN ($next_snapshot) s ON h.user_id = s.user_id
WHERE h.exp_dt = $open_end AND h.compared IS DISTINCT FROM s.compared
