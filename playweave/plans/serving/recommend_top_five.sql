SELECT user_id, position, s.artist_id, score, artist_name,
       'Artist ' || position || ': ' || artist_name AS line
FROM ranked_scores s
LEFT JOIN alias_map ON bad_id = s.artist_id
LEFT JOIN catalog_names c ON c.artist_id = coalesce(good_id, s.artist_id)
WHERE model_rank = 10 AND position < 5
