-- Given changes: the deletes and version starts among them, each with the time of the next.
SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS until
FROM (
    FROM changes
    WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id)
    QUALIFY op = 'D' OR lag(op) OVER w = 'D' OR lag(compared) OVER w IS DISTINCT FROM compared
)
