WITH days(day) AS (VALUES (DATE '2017-12-31'), (DATE '2018-03-15'), (DATE '2018-06-29'))
SELECT day AS as_of, $profile, eff_dt, exp_dt FROM ($holders)
