-- For every movie with genres, the ten most Jaccard-similar other movies (ties by id).
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), sz AS (SELECT movie_id, count(*) AS n FROM mg GROUP BY movie_id),
inter AS (
  SELECT a.movie_id AS t, b.movie_id AS m, count(*) AS c FROM mg a JOIN mg b ON a.genre = b.genre
  WHERE a.movie_id <> b.movie_id GROUP BY 1, 2
), allp AS (
  SELECT x.movie_id AS target_id, y.movie_id,
         CAST(coalesce(i.c, 0) AS DOUBLE) / (x.n + y.n - coalesce(i.c, 0)) AS similarity
  FROM sz x JOIN sz y ON x.movie_id <> y.movie_id
  LEFT JOIN inter i ON i.t = x.movie_id AND i.m = y.movie_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY target_id ORDER BY similarity DESC, movie_id) AS INTEGER) AS rank
  FROM allp
)
SELECT target_id, rank, movie_id, similarity FROM r WHERE rank <= 10
