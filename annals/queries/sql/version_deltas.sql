WITH versions AS (SELECT *, [$counters] AS counters FROM ($versions))
SELECT v.user_id, v.eff_dt, v.average_stars,
       p.eff_dt AS previous_eff_dt, p.average_stars AS previous_stars,
       v.review_count::BIGINT - p.review_count AS review_change,
       CASE WHEN p.eff_dt IS NOT NULL THEN coalesce(array_to_string(
           [c FOR c, i IN $tracked_names IF v.compared[i] IS DISTINCT FROM p.compared[i]], ','
       ), '') END AS changed_columns,
       CASE WHEN p.eff_dt IS NOT NULL
           THEN len([c FOR c, i IN v.counters IF c < p.counters[i]]) > 0
       END AS counter_fell
FROM versions v ASOF LEFT JOIN versions p ON v.user_id = p.user_id AND v.eff_dt > p.eff_dt
