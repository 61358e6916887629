-- Every ratings row with its first data problem, else NULL.
WITH k AS (SELECT DISTINCT movie_id FROM movies)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.received_at,
  CASE WHEN r.movie_id IS NULL THEN 'no_movie'
       WHEN r.rating IS NULL OR isnan(r.rating) THEN 'no_rating'
       WHEN NOT (r.rating >= 0.5 AND r.rating <= 5.0 AND r.rating * 2 = floor(r.rating * 2)) THEN 'off_scale'
       WHEN k.movie_id IS NULL THEN 'unknown_movie'
       WHEN r.rated_at IS NULL THEN 'no_time'
       WHEN r.rated_at < TIMESTAMPTZ '1995-01-01 00:00:00+00' OR r.rated_at > r.received_at THEN 'bad_time'
  END AS problem
FROM ratings r LEFT JOIN k ON k.movie_id = r.movie_id
