-- A condition on snapshot rows: the one row per user and run date that counts.
user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, run_date ORDER BY date DESC NULLS LAST, $greatest_first
) = 1
