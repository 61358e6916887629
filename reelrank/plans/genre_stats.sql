-- Movies, valid ratings and mean rating per vocabulary genre.
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), v AS (
  SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
SELECT mg.genre, count(DISTINCT mg.movie_id) AS n_movies, count(v.rating) AS n_ratings, avg(v.rating) AS mean_rating
FROM mg LEFT JOIN v USING (movie_id) GROUP BY mg.genre
