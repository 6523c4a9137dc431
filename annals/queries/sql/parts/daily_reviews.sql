-- The last review per user, business and day.
FROM ($dated_reviews)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id, day ORDER BY written_at DESC, review_id DESC
) = 1
