-- Count of each data problem over the stored catalogue, one row per check.
WITH m AS (
  SELECT *, string_split(genres, '|') AS raw_tokens,
         list_filter(string_split(genres, '|'), lambda x: x <> '') AS tokens
  FROM movies
)
SELECT 'rows' AS "check", count(*) AS n_rows FROM m
UNION ALL SELECT 'distinct_ids', count(DISTINCT movie_id) FROM m
UNION ALL SELECT 'no_title', count(*) FROM m WHERE title IS NULL OR title = ''
UNION ALL SELECT 'padded_title', count(*) FROM m WHERE starts_with(title, ' ') OR ends_with(title, ' ')
UNION ALL SELECT 'non_ascii_title', count(*) FROM m WHERE regexp_matches(title, '[^\x00-\x7F]')
UNION ALL SELECT 'no_genres', count(*) FROM m
  WHERE genres IS NULL OR genres = '' OR genres = '(no genres listed)' OR len(tokens) = 0
UNION ALL SELECT 'empty_token', count(*) FROM m WHERE len(tokens) > 0 AND list_contains(raw_tokens, '')
UNION ALL SELECT 'repeated_token', count(*) FROM m WHERE len(tokens) > len(list_distinct(tokens))
UNION ALL SELECT 'no_year', count(*) FROM m
  WHERE title IS NOT NULL AND NOT regexp_matches(rtrim(title, ' '), '\([0-9]{4}\)$')
