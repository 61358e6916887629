-- Each movie's genre set: distinct non-empty '|' tokens over all its rows.
SELECT DISTINCT movie_id, g AS genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies
      WHERE genres IS NOT NULL AND genres <> '(no genres listed)')
WHERE g <> ''
