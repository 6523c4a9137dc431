WITH covered AS (
    SELECT user_id, count(*) AS n, any_value(compared) AS compared
    FROM ($usable) WHERE DATE '2018-07-31' BETWEEN eff_dt AND exp_dt GROUP BY user_id
)
SELECT user_id, CASE
    WHEN n IS NULL THEN 'missing_in_history'
    WHEN s.run_date IS NULL THEN 'missing_in_snapshot'
    WHEN n > 1 THEN 'several_versions'
    WHEN h.compared IS DISTINCT FROM s.compared THEN 'values_differ'
END AS issue, coalesce(n, 0) AS covering_rows
FROM covered h FULL JOIN (FROM ($counted) WHERE run_date = DATE '2018-07-31') s USING (user_id)
WHERE issue IS NOT NULL
