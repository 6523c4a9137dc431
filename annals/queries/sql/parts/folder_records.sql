-- The well-formed records as the folder layout reads them.
SELECT * EXCLUDE (kept) REPLACE (average_stars::DOUBLE AS average_stars) FROM ($csv_records)
