-- Rows, distinct users and distinct movies per UTC month of the rating time.
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
