WITH checked AS (
    SELECT run_date, unnest(map_entries(MAP {
        'missing_id': user_id IS NULL,
        'malformed_id': NOT regexp_full_match(user_id, '[A-Za-z0-9_-]{22}'),
        'null_tracked': list_count($compared_17) < 17,
        'negative_counter': least($counters) < 0,
        'stars_out_of_range': isnan(average_stars) OR average_stars < 1 OR average_stars > 5,
        'future_sign_up': member_since > run_date,
        'malformed_elite': NOT regexp_full_match(elite, 'None|[0-9]{4}( [0-9]{4})*')
    })) AS test
    FROM user_snapshots
)
SELECT run_date, test.key AS rule, count(*) AS checked_rows,
       count(*) FILTER (test.value) AS failed_rows
FROM checked
GROUP BY ALL
