-- The ten movies with the most valid ratings.
WITH s AS (
  SELECT movie_id, count(*) AS n_ratings FROM ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id
), t AS (
  SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title FROM movies GROUP BY movie_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank, movie_id, n_ratings FROM s
)
SELECT r.rank, r.movie_id, t.title, r.n_ratings FROM r LEFT JOIN t USING (movie_id) WHERE r.rank <= 10
