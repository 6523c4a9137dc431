WITH faulty AS (WITH delivered AS ($counted) FROM ($after_pending_runs)),
restated AS (
    WITH delivered AS (
        SELECT *, $compared_17 AS compared FROM user_snapshots WHERE run_date != DATE '2018-08-31'
        UNION ALL
        SELECT *, $compared_17 FROM late_snapshots WHERE run_date = DATE '2018-08-31'
    )
    FROM ($after_pending_runs)
)
SELECT *, 'removed' AS effect FROM (FROM faulty EXCEPT ALL FROM restated)
UNION ALL
SELECT *, 'added' FROM (FROM restated EXCEPT ALL FROM faulty)
