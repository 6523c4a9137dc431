WITH intervals AS (SELECT DISTINCT user_id, eff_dt, exp_dt FROM ($usable))
SELECT user_id, a.eff_dt AS first_eff_dt, a.exp_dt AS first_exp_dt,
       b.eff_dt AS second_eff_dt, b.exp_dt AS second_exp_dt,
       (least(a.exp_dt, b.exp_dt) - greatest(a.eff_dt, b.eff_dt) + 1)::INT AS shared_days
FROM intervals a JOIN intervals b USING (user_id)
WHERE (a.eff_dt, a.exp_dt) < (b.eff_dt, b.exp_dt) AND shared_days > 0
