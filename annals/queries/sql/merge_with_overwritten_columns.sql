SELECT h.* REPLACE (
    IF(s.user_id IS NULL, h.name, s.name) AS name,
    IF(s.user_id IS NULL, h.member_since, s.member_since) AS member_since,
    IF(s.user_id IS NULL, h.elite, s.elite) AS elite
)
FROM ($after_next_run) h LEFT JOIN ($next_snapshot) s ON h.user_id = s.user_id
