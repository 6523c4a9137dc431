SELECT file_name, line_no,
       CASE
           WHEN len(written) != 22 THEN 'field_count'
           WHEN bad_field IS NOT NULL THEN 'bad_value'
           WHEN trimmed[1] = '' THEN 'missing_key'
       END AS reason,
       CASE WHEN reason = 'bad_value' THEN ($field_names)[bad_field] END AS bad_column,
       line
FROM ($csv_lines)
WHERE is_record AND reason IS NOT NULL
