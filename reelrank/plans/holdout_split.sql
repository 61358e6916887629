-- Valid rows with in_train: md5 of 'seed:user:movie', first 8 hex digits mod 100, below 80.
SELECT user_id, movie_id, rating, rated_at,
       (('0x' || substr(md5(concat_ws(':', 42, user_id, movie_id)), 1, 8))::BIGINT % 100) < 80 AS in_train
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
