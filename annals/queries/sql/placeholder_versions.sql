WITH uncovered AS (
    SELECT review_id, user_id, day,
           max(exp_dt) FILTER (exp_dt < day) AS ended, min(eff_dt) FILTER (eff_dt > day) AS resumed
    FROM ($dated_reviews) LEFT JOIN ($usable) USING (user_id)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY review_id, user_id, day
    HAVING count(*) FILTER (day BETWEEN eff_dt AND exp_dt) = 0
)
SELECT user_id, min(day) AS eff_dt, max(day) AS exp_dt, count(*) AS uncovered_reviews, CASE
    WHEN ended IS NULL AND resumed IS NULL THEN 'unknown_user'
    WHEN ended IS NULL THEN 'before_first'
    WHEN resumed IS NULL THEN 'after_last'
    ELSE 'in_gap'
END AS reason
FROM uncovered
GROUP BY user_id, ended, resumed
