-- The folder history in the table layout.
SELECT * EXCLUDE (date) REPLACE (average_stars::FLOAT AS average_stars), date AS proc_dt
FROM folder_history
