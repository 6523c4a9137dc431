WITH days(day) AS (VALUES (DATE '2017-07-31'), (DATE '2018-07-31')), held AS ($holders)
SELECT user_id,
       CASE WHEN a.day IS NULL THEN 'joined' WHEN b.day IS NULL THEN 'left' ELSE 'changed' END
           AS status,
       b.review_count::BIGINT - a.review_count AS review_change,
       b.useful::BIGINT - a.useful AS useful_change,
       b.fans::BIGINT - a.fans AS fans_change
FROM (FROM held WHERE day = DATE '2017-07-31') a
FULL JOIN (FROM held WHERE day = DATE '2018-07-31') b USING (user_id)
WHERE a.compared IS DISTINCT FROM b.compared
