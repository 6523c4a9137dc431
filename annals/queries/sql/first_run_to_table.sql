SELECT $profile, run_date AS eff_dt, $open_end AS exp_dt, date AS proc_dt
FROM ($table_records)
WHERE run_date = DATE '2018-07-31'
