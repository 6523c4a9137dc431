-- Each line with its run date, its fields (as written, unquoted, trimmed) and its first bad field.
WITH contents AS (
    SELECT file_name, line_no, regexp_replace(line, '\r\z', '') AS line,
           try_strptime(
               regexp_extract(file_name, '^user_([0-9]{8})_[0-9]+\.csv\z', 1), '%Y%m%d'
           )::DATE AS run_date
    FROM snapshot_lines
),
split AS (
    SELECT *, regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS written
    FROM contents
),
unquoted AS (
    SELECT *, [
        IF(
            f LIKE '"%',
            replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
            f
        )
        FOR f IN written
    ] AS kept
    FROM split
),
bare AS (
    SELECT *, [nullif(ltrim(f, ' '), '') FOR f IN kept] AS bare,
           [IF(written[i] LIKE '"%', f, ltrim(f, ' ')) FOR f, i IN kept] AS trimmed
    FROM unquoted
)
SELECT *, line_no > 1 AND ltrim(line, ' ') != '' AS is_record, list_min([
    i FOR f, i IN bare IF f IS NOT NULL AND NOT CASE
        WHEN i IN (1, 2, 9) THEN true
        WHEN i = 10 THEN regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')
        WHEN i IN (4, 22) THEN $is_day_or_time
        ELSE regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS INT) IS NOT NULL
    END
]) AS bad_field
FROM bare
