SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, user_id)::INT - 1 AS position,
       user_id, score
FROM all_scores ANTI JOIN links USING (user_id, artist_id)
WHERE model_rank = 10
QUALIFY position < 5
