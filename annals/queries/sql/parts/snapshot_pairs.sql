-- Per run date and user in that snapshot or the one before: both rows, as structs.
WITH rows AS (SELECT *, $compared_15 AS compared_15 FROM ($counted))
FROM (SELECT run_date, user_id, r AS later FROM rows r)
FULL JOIN (
    SELECT s.run_date, user_id, r AS earlier FROM rows r JOIN ($steps) s ON r.run_date = s.previous
) USING (run_date, user_id)
