WITH rows AS (SELECT *, [review_count::DOUBLE, average_stars::DOUBLE] AS pair FROM ($usable)),
starts AS (
    FROM rows r
    WHERE NOT EXISTS (
        FROM rows o
        WHERE o.user_id = r.user_id AND o.pair IS NOT DISTINCT FROM r.pair
          AND r.eff_dt - 1 BETWEEN o.eff_dt AND o.exp_dt
    )
),
assigned AS (
    SELECT user_id, review_count, average_stars, exp_dt, (
        SELECT max(s.eff_dt) FROM starts s
        WHERE s.user_id = r.user_id AND s.pair IS NOT DISTINCT FROM r.pair AND s.eff_dt <= r.eff_dt
    ) AS eff_dt
    FROM rows r
)
SELECT user_id, review_count, average_stars, eff_dt, max(exp_dt) AS exp_dt, count(*) AS source_rows
FROM assigned
GROUP BY ALL
