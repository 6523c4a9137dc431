SELECT run_date, column_name,
       count(*) FILTER (v IS NULL) AS null_rows, count(*) FILTER (v = 0) AS zero_rows,
       count(DISTINCT v) AS distinct_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (
    SELECT run_date, unnest($tracked_names) AS column_name, unnest($compared_17) AS v
    FROM user_snapshots
)
GROUP BY ALL
