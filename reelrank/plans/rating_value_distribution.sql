-- Rows and distinct users per rating value; NaN and NULL each form one group.
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY rating
