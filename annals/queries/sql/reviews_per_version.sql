SELECT v.user_id, eff_dt, exp_dt, count(review_id) AS review_total,
       count(DISTINCT business_id) AS businesses, avg(stars) AS mean_stars
FROM (SELECT DISTINCT user_id, eff_dt, exp_dt FROM ($usable)) v
LEFT JOIN ($dated_reviews) r ON r.user_id = v.user_id AND day BETWEEN eff_dt AND exp_dt
GROUP BY ALL
