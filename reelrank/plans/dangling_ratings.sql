-- Movie ids named by ratings but absent from the catalogue.
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
