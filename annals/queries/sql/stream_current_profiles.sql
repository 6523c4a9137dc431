SELECT $profile, change_id, changed_at
FROM ($changes)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY $last_first) = 1 AND op != 'D'
