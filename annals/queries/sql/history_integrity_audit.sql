WITH conflicts AS (
    SELECT user_id, eff_dt FROM user_history h GROUP BY ALL HAVING count(DISTINCT h) > 1
),
counted AS (
    SELECT user_id, count(*) AS row_count,
           count(*) FILTER (exp_dt = $open_end) AS open_rows,
           count(*) FILTER (eff_dt > exp_dt) AS inverted_rows,
           count(*) - count(DISTINCT h) AS repeated_rows,
           (SELECT count(*) FROM conflicts c WHERE c.user_id IS NOT DISTINCT FROM h.user_id)
               AS conflicting_starts
    FROM user_history h GROUP BY user_id
)
FROM counted
WHERE user_id IS NULL OR open_rows > 1
   OR inverted_rows > 0 OR repeated_rows > 0 OR conflicting_starts > 0
