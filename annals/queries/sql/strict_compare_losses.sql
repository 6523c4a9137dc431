WITH tested AS (
    SELECT user_id, eff_dt, [h.compared[i] = s.compared[i] FOR i IN range(1, 18)] AS tests,
           h.compared IS DISTINCT FROM s.compared AS really_changed
    FROM ($stored) h JOIN ($next_snapshot) s USING (user_id)
    WHERE exp_dt = $open_end
)
SELECT user_id, eff_dt, (17 - list_count(tests))::INT AS null_columns, really_changed
FROM tested
WHERE null_columns > 0 AND len([t FOR t IN tests IF NOT t]) = 0
