-- The well-formed records, typed and trimmed. The rating stays text, and kept is untrimmed.
SELECT nullif(trimmed[1], '') AS user_id, nullif(trimmed[2], '') AS name,
       bare[3]::INT AS review_count, bare[4][:10]::DATE AS member_since,
       bare[5]::INT AS useful, bare[6]::INT AS funny, bare[7]::INT AS cool, bare[8]::INT AS fans,
       nullif(trimmed[9], '') AS elite, bare[10] AS average_stars,
       bare[11]::INT AS compliment_hot, bare[12]::INT AS compliment_more,
       bare[13]::INT AS compliment_profile, bare[14]::INT AS compliment_cute,
       bare[15]::INT AS compliment_list, bare[16]::INT AS compliment_note,
       bare[17]::INT AS compliment_plain, bare[18]::INT AS compliment_cool,
       bare[19]::INT AS compliment_funny, bare[20]::INT AS compliment_writer,
       bare[21]::INT AS compliment_photos, bare[22][:10]::DATE AS date, run_date, kept
FROM ($csv_lines)
WHERE is_record AND run_date IS NOT NULL AND len(written) = 22 AND bad_field IS NULL
