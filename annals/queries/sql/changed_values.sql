FROM (
    SELECT run_date, user_id, unnest($tracked_names) AS column_name,
           unnest(earlier.compared) AS old_value, unnest(later.compared) AS new_value
    FROM ($snapshot_pairs) WHERE earlier IS NOT NULL AND later IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
