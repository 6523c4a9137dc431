SELECT $profile, min(run_date) OVER u AS first_seen, run_date AS last_seen,
       (count(*) OVER u)::INT AS snapshots_seen,
       run_date < (SELECT max(run_date) FROM user_snapshots) AS is_deleted
FROM ($counted)
WINDOW u AS (PARTITION BY user_id)
QUALIFY run_date = max(run_date) OVER u
