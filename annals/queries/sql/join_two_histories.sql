WITH standing AS (
    SELECT *, coalesce(
        lead(day) OVER (PARTITION BY user_id, business_id ORDER BY day) - 1, $open_end
    ) AS until
    FROM ($daily_reviews)
),
periods AS (SELECT user_id, eff_dt, exp_dt, max(fans) AS fans FROM user_history GROUP BY ALL)
SELECT review_id, eff_dt, exp_dt, user_id, business_id, stars, fans,
       greatest(day, eff_dt) AS valid_from, least(until, exp_dt) AS valid_to
FROM standing JOIN periods USING (user_id)
WHERE valid_from <= valid_to
