SELECT model_rank, avg(overlap) AS score, count(overlap) AS n_users,
       score IS NOT NULL AND row_number() OVER (ORDER BY score DESC, model_rank) = 1 AS is_best,
       'The model score for rank ' || model_rank || ' is ' || score::DECIMAL(7, 6) AS line
FROM user_factors LEFT JOIN user_overlaps USING (model_rank, user_id)
GROUP BY model_rank
