SELECT run_date, op, $profile
FROM (
    SELECT run_date,
           CASE WHEN earlier IS NULL THEN 'I' WHEN later IS NULL THEN 'D' ELSE 'U' END AS op,
           source.* EXCLUDE (run_date)
    FROM (SELECT *, coalesce(later, earlier) AS source FROM ($snapshot_pairs))
    WHERE earlier.compared IS DISTINCT FROM later.compared
)
