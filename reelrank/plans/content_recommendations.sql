-- Each user's ten unrated movies with the highest sum of profile weights over their genres,
-- summed as (sum of the genre parts) / total so that equal scores are bit-equal.
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), v AS (SELECT DISTINCT genre FROM mg), hm AS (SELECT DISTINCT movie_id FROM mg),
j AS (
  SELECT r.user_id, r.movie_id, r.rating FROM ratings r JOIN hm USING (movie_id)
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
), tot AS (SELECT user_id, sum(rating) AS total FROM j GROUP BY user_id HAVING sum(rating) <> 0),
part AS (SELECT j.user_id, mg.genre, sum(j.rating) AS p FROM j JOIN mg USING (movie_id) GROUP BY 1, 2),
w AS (SELECT tot.user_id, part.genre, part.p FROM tot JOIN part USING (user_id)),
rated AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL),
sc AS (
  SELECT tot.user_id, hm.movie_id, coalesce(sum(w.p), 0.0) / any_value(tot.total) AS score
  FROM tot CROSS JOIN hm
  JOIN mg ON mg.movie_id = hm.movie_id
  LEFT JOIN w ON w.user_id = tot.user_id AND w.genre = mg.genre
  WHERE NOT EXISTS (SELECT 1 FROM rated WHERE rated.user_id = tot.user_id AND rated.movie_id = hm.movie_id)
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM sc
), t AS (
  SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title FROM movies GROUP BY movie_id
)
SELECT r.user_id, r.rank, r.movie_id, t.title, r.score FROM r LEFT JOIN t USING (movie_id) WHERE r.rank <= 10
