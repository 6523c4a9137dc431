WITH common AS (FROM ($snapshot_pairs) WHERE earlier IS NOT NULL AND later IS NOT NULL),
flagged AS (
    SELECT run_date, user_id,
           earlier.compared_15 IS DISTINCT FROM later.compared_15 AS tracked_15,
           earlier.compared IS DISTINCT FROM later.compared AS tracked_17,
           tracked_17 OR earlier.name IS DISTINCT FROM later.name AS with_name,
           with_name OR earlier.elite IS DISTINCT FROM later.elite
               OR earlier.member_since IS DISTINCT FROM later.member_since AS all_columns
    FROM ($steps) LEFT JOIN common USING (run_date)
    WHERE previous IS NOT NULL
)
SELECT run_date, column_set, count(user_id) AS common_users,
       count(*) FILTER (differs) AS changed_users
FROM flagged UNPIVOT (differs FOR column_set IN (tracked_15, tracked_17, with_name, all_columns))
GROUP BY ALL
