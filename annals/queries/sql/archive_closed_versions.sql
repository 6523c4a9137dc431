SELECT *, IF(exp_dt < DATE '2018-01-01', 'archive', 'live') AS store,
       CASE WHEN store = 'archive' THEN year(exp_dt)::INT END AS archive_year
FROM user_history
