-- Valid ratings of user 1000000 with ASCII titles.
WITH t AS (
  SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title FROM movies GROUP BY movie_id
)
SELECT r.user_id, r.movie_id, t.title, r.rating, r.rated_at
FROM ratings r LEFT JOIN t USING (movie_id)
WHERE r.user_id IN (1000000) AND r.movie_id IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating)
