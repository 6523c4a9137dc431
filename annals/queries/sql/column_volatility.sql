WITH pairs AS (
    SELECT [c FOR c, i IN $tracked_names IF v.compared[i] IS DISTINCT FROM p.compared[i]] AS changed
    FROM ($versions) v ASOF JOIN ($versions) p ON v.user_id = p.user_id AND v.eff_dt > p.eff_dt
    WHERE v.eff_dt <= p.exp_dt + 1
)
SELECT column_name, count(changed) AS changes,
       count(*) FILTER (len(changed) = 1) AS sole_changes
FROM (SELECT unnest($tracked_names) AS column_name)
LEFT JOIN pairs ON list_contains(changed, column_name)
GROUP BY column_name
