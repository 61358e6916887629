-- Movie pairs movie_a < movie_b with genre Jaccard at least 0.8.
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), sz AS (SELECT movie_id, count(*) AS n FROM mg GROUP BY movie_id),
inter AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS c
  FROM mg a JOIN mg b ON a.genre = b.genre AND a.movie_id < b.movie_id GROUP BY 1, 2
)
SELECT i.movie_a, i.movie_b, CAST(i.c AS DOUBLE) / (x.n + y.n - i.c) AS similarity
FROM inter i JOIN sz x ON x.movie_id = i.movie_a JOIN sz y ON y.movie_id = i.movie_b
WHERE CAST(i.c AS DOUBLE) / (x.n + y.n - i.c) >= 0.8
