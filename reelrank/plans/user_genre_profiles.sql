-- Rating-weighted share of every vocabulary genre per user.
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), v AS (SELECT DISTINCT genre FROM mg), hm AS (SELECT DISTINCT movie_id FROM mg),
j AS (
  SELECT r.user_id, r.movie_id, r.rating FROM ratings r JOIN hm USING (movie_id)
  WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)
), tot AS (SELECT user_id, sum(rating) AS total FROM j GROUP BY user_id),
part AS (SELECT j.user_id, mg.genre, sum(j.rating) AS p FROM j JOIN mg USING (movie_id) GROUP BY 1, 2)
SELECT tot.user_id, v.genre,
       CASE WHEN tot.total = 0 THEN NULL ELSE coalesce(part.p, 0) / tot.total END AS weight
FROM tot CROSS JOIN v LEFT JOIN part ON part.user_id = tot.user_id AND part.genre = v.genre
