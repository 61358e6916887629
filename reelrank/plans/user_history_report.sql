-- 'title: rating' lines for user 1000000, rating with one decimal rounded half away from zero.
WITH t AS (
  SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title FROM movies GROUP BY movie_id
)
SELECT r.movie_id, coalesce(t.title, '') || ': ' || CAST(round(CAST(r.rating AS DECIMAL(38, 18)), 1) AS DECIMAL(38, 1)) AS line
FROM ratings r LEFT JOIN t USING (movie_id)
WHERE r.user_id = 1000000 AND r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
