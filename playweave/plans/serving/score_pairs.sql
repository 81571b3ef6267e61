SELECT user_id, artist_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INT - 1 AS position
FROM all_scores JOIN later_links USING (user_id, artist_id)
WHERE model_rank = 10
