SELECT review_id, user_id, written_at, stars, eff_dt, review_count, fans, elite, average_stars
FROM ($reviews_with_versions)
