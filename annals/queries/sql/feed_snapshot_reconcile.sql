WITH latest AS (
    FROM ($changes) JOIN ($steps) ON day <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, user_id ORDER BY $last_first) = 1
)
SELECT run_date, user_id, CASE
    WHEN op = 'D' AND s.compared IS NOT NULL THEN 'deleted_but_present'
    WHEN op != 'D' AND s.compared IS NULL THEN 'missing_in_snapshot'
    WHEN op != 'D' AND s.compared IS DISTINCT FROM c.compared THEN 'values_differ'
END AS issue, change_id
FROM latest c LEFT JOIN ($counted) s USING (run_date, user_id)
WHERE issue IS NOT NULL
