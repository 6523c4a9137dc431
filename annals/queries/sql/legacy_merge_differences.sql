WITH legacy AS (SELECT * EXCLUDE (branch) FROM ($legacy_merge)), safe AS ($after_next_run)
SELECT *, count(*) AS copies
FROM (
    SELECT *, 'removed' AS effect FROM (FROM legacy EXCEPT ALL FROM safe)
    UNION ALL
    SELECT *, 'added' FROM (FROM safe EXCEPT ALL FROM legacy)
)
GROUP BY ALL
