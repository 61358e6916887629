-- One row per (user, movie): latest rated_at (NULL oldest), then latest received_at, then highest rating.
WITH v AS (
  SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, received_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM v
)
SELECT user_id, movie_id, rating, rated_at, received_at, n_versions FROM r WHERE rn = 1
