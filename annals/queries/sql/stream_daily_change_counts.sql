SELECT changed_at::DATE AS change_day, count(*) AS total_changes,
       count(*) FILTER (op = 'I') AS inserts,
       count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT change_id, op, changed_at, received_at FROM profile_changes)
GROUP BY ALL
