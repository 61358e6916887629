-- Jaccard genre similarity of movie 2367 to every movie with genres.
WITH mg AS (
  SELECT DISTINCT movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
        WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
  WHERE g <> ''
), sz AS (SELECT movie_id, count(*) AS n FROM mg GROUP BY movie_id),
t AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id = 2367),
tn AS (SELECT t.movie_id, coalesce(sz.n, 0) AS n FROM t LEFT JOIN sz USING (movie_id)),
inter AS (
  SELECT b.movie_id, count(*) AS c FROM mg a JOIN mg b ON a.genre = b.genre
  WHERE a.movie_id = 2367 GROUP BY b.movie_id
)
SELECT tn.movie_id AS target_id, sz.movie_id,
       CAST(coalesce(inter.c, 0) AS DOUBLE) / (tn.n + sz.n - coalesce(inter.c, 0)) AS similarity
FROM tn CROSS JOIN sz LEFT JOIN inter ON inter.movie_id = sz.movie_id
