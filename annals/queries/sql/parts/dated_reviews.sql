-- Each review once, with its day.
SELECT DISTINCT *, written_at::DATE AS day FROM reviews
