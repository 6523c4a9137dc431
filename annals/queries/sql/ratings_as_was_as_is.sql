WITH asked AS (
    SELECT user_id, stars, date_trunc('month', r.day)::DATE AS review_month,
           unnest(['as_was', 'as_is']) AS basis, unnest([r.day, $open_end]) AS day
    FROM ($dated_reviews) r WHERE r.day IS NOT NULL
),
days AS (SELECT DISTINCT day FROM asked)
SELECT basis, review_month, CASE
    WHEN fans >= 10 THEN 'many' WHEN fans >= 1 THEN 'some' WHEN fans < 1 THEN 'none' ELSE 'unknown'
END AS fan_band, count(*) AS review_total, avg(stars) AS mean_stars
FROM asked LEFT JOIN ($holders) USING (user_id, day)
GROUP BY ALL
