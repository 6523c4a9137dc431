WITH days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2017-08-01', DATE '2018-07-31', INTERVAL 1 DAY) t(day)
)
SELECT user_id, count(*)::INT AS covered_days, avg(average_stars) AS mean_stars,
       avg(fans) AS mean_fans
FROM ($holders)
GROUP BY user_id
