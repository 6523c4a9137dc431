WITH days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2017-01-31', DATE '2018-07-31', INTERVAL 1 DAY) t(day)
)
SELECT day AS as_of, count(user_id) AS active_users,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews,
       coalesce(sum(fans), 0)::BIGINT AS total_fans
FROM days LEFT JOIN ($holders) USING (day)
GROUP BY day
