-- Bands can change only on a day on which some version starts, or after one ends.
WITH days AS (SELECT DISTINCT unnest([eff_dt, exp_dt + 1]) AS day FROM user_history),
calendar AS (
    SELECT day, lead(day) OVER (ORDER BY day) - 1 AS until, row_number() OVER (ORDER BY day) AS step
    FROM days
),
banded AS (
    SELECT user_id, day, until, step, [
        list_max([edge FOR edge IN [0, 1, 10, 100, 1000] IF edge <= counter])
        FOR counter IN [review_count, useful, fans]
    ] AS bands
    FROM ($holders) JOIN calendar USING (day)
)
SELECT user_id, bands[1] AS review_count_from, bands[2] AS useful_from, bands[3] AS fans_from,
       min(day) AS eff_dt, max(until) AS exp_dt
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY user_id, bands ORDER BY day) AS stretch
    FROM banded
)
GROUP BY user_id, bands, stretch
