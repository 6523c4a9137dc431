-- The order in which versions claim a day.
eff_dt DESC, exp_dt DESC, $greatest_first, proc_dt DESC NULLS LAST
