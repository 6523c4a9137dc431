WITH pieces AS (
    SELECT run_date, user_id,
           string_split(earlier.elite, ' ') AS had, string_split(later.elite, ' ') AS has
    FROM ($snapshot_pairs) WHERE earlier.elite IS NOT NULL AND later.elite IS NOT NULL
)
SELECT DISTINCT run_date, user_id, piece::INT AS elite_year,
       IF(list_contains(has, piece), 'granted', 'revoked') AS movement
FROM (SELECT *, unnest(had || has) AS piece FROM pieces)
WHERE regexp_full_match(piece, '[0-9]{4}')
  AND list_contains(had, piece) != list_contains(has, piece)
