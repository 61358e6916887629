-- Count of each data problem over the stored ratings, one row per check.
WITH k AS (SELECT DISTINCT movie_id FROM movies),
r AS (SELECT r.*, k.movie_id AS known FROM ratings r LEFT JOIN k ON k.movie_id = r.movie_id)
SELECT 'rows' AS "check", count(*) AS n_rows FROM ratings
UNION ALL SELECT 'distinct_rows', count(*) FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'no_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'no_rating', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
  AND NOT (rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))
UNION ALL SELECT 'unknown_movie', count(*) FROM r WHERE movie_id IS NOT NULL AND known IS NULL
UNION ALL SELECT 'no_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'bad_time', count(*) FROM ratings
  WHERE rated_at < TIMESTAMPTZ '1995-01-01 00:00:00+00' OR rated_at > received_at
UNION ALL SELECT 'late', count(*) FROM ratings WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000
UNION ALL SELECT 'repeat_pairs', (SELECT count(*) FROM ratings WHERE movie_id IS NOT NULL)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL))
