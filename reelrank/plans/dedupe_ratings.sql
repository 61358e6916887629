-- Distinct ratings rows over all five columns.
SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM ratings
