-- Ratings received more than 24 hours after they were given, with the lag in hours.
SELECT user_id, movie_id, rating, rated_at, received_at,
       (epoch_us(received_at) - epoch_us(rated_at)) / 3.6e9 AS lag_hours
FROM ratings
WHERE rated_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(rated_at)) / 3.6e9 > 24
