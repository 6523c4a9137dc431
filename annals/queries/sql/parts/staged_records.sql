-- The well-formed records, trimmed and in the table's types.
SELECT * EXCLUDE (kept) REPLACE (average_stars::FLOAT AS average_stars) FROM ($csv_records)
