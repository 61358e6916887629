-- Catalogue ids stored more than once, with distinct titles and genres.
SELECT movie_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles, count(DISTINCT genres) AS n_genres,
       count(DISTINCT title) > 1 OR count(DISTINCT genres) > 1 AS conflicting
FROM movies GROUP BY movie_id HAVING count(*) > 1
