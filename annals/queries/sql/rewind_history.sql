SELECT * REPLACE (IF(exp_dt >= DATE '2018-05-30', $open_end, exp_dt) AS exp_dt)
FROM user_history
WHERE eff_dt < DATE '2018-05-31'
