WITH changes AS ($changes)
SELECT change_id, $profile, changed_at AS valid_from, until AS valid_to
FROM ($turning_points)
WHERE op != 'D'
