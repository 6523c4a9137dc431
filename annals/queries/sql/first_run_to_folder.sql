SELECT $profile, date, run_date AS eff_dt, $open_end AS exp_dt
FROM ($folder_records)
WHERE run_date = DATE '2018-07-31'
