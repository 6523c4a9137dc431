-- The well-formed records as the table layout reads them.
SELECT * EXCLUDE (kept) REPLACE (
    nullif(kept[1], '') AS user_id, nullif(kept[2], '') AS name, nullif(kept[9], '') AS elite,
    average_stars::FLOAT AS average_stars
)
FROM ($csv_records)
