-- Movie id to display title: smallest non-NULL title, non-ASCII characters deleted.
SELECT movie_id, regexp_replace(min(title), '[^\x00-\x7F]', '', 'g') AS title, min(title) AS raw_title
FROM movies GROUP BY movie_id
