SELECT user_id, business_id, day AS eff_dt,
       coalesce(lead(day) OVER (PARTITION BY user_id, business_id ORDER BY day) - 1, $open_end)
           AS exp_dt,
       stars, review_id
FROM (
    FROM ($daily_reviews)
    WINDOW w AS (PARTITION BY user_id, business_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR stars IS DISTINCT FROM lag(stars) OVER w
)
