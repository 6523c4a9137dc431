-- Each review once, with the version that holds on its day.
WITH days AS (SELECT DISTINCT day FROM ($dated_reviews))
FROM ($dated_reviews) LEFT JOIN ($holders) USING (user_id, day)
