SELECT known_on, user_id, change_id, changed_at, review_count, useful, fans, average_stars
FROM ($changes)
JOIN (VALUES (DATE '2018-10-01'), (DATE '2018-10-03'), (DATE '2018-11-01')) days(known_on)
    ON received_at < known_on
WHERE day < DATE '2018-10-01'
QUALIFY row_number() OVER (PARTITION BY known_on, user_id ORDER BY $last_first) = 1 AND op != 'D'
