-- Each keyed change once.
SELECT *, $compared_17 AS compared, changed_at::DATE AS day
FROM profile_changes
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY change_id) = 1
