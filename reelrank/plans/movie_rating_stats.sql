-- Per rated movie: valid rows, distinct raters, mean rating and ASCII title.
WITH s AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  GROUP BY movie_id
), t AS (
  SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title FROM movies GROUP BY movie_id
)
SELECT s.movie_id, t.title, s.n_ratings, s.n_users, s.mean_rating FROM s LEFT JOIN t USING (movie_id)
