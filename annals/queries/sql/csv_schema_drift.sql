WITH fields AS (
    SELECT run_date, unnest($field_names) AS column_name,
           unnest(IF(is_record AND len(bare) = 22, bare, [])) AS f
    FROM ($csv_lines) WHERE run_date IS NOT NULL
),
tested AS (
    SELECT *, regexp_full_match(f, '-?[0-9]+') AS whole,
           CASE WHEN f IS NOT NULL THEN $is_day_or_time END AS timely
    FROM fields
),
inferred AS (
    SELECT run_date, column_name, CASE
        WHEN bool_and(whole) AND count(f) = count(try_cast(f AS INT)) THEN 'int'
        WHEN bool_and(whole) AND count(f) = count(try_cast(f AS BIGINT)) THEN 'bigint'
        WHEN bool_and(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(timely AND len(f) = 10) THEN 'date'
        WHEN bool_and(timely) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
    FROM tested GROUP BY ALL
)
SELECT *, coalesce(
    inferred_type != lag(inferred_type) OVER (PARTITION BY column_name ORDER BY run_date), false
) AS drifted
FROM inferred
