FROM (
    SELECT user_id, eff_dt, unnest(['name', 'member_since', 'elite']) AS column_name,
           unnest([h.name, h.member_since::TEXT, h.elite]) AS stored_value,
           unnest([s.name, s.member_since::TEXT, s.elite]) AS snapshot_value
    FROM ($stored) h JOIN ($next_snapshot) s USING (user_id)
    WHERE exp_dt = $open_end AND h.compared IS NOT DISTINCT FROM s.compared
)
WHERE stored_value IS DISTINCT FROM snapshot_value
