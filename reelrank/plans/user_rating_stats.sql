-- Per user: valid ratings, their mean, first and last rating time.
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY user_id
