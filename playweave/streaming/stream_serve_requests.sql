SELECT request_id, position, user_id, s.artist_id, score, artist_name
FROM (SELECT DISTINCT request_id, user_id FROM rec_requests)
JOIN ranked_scores s USING (user_id)
LEFT JOIN alias_map ON bad_id = s.artist_id
LEFT JOIN catalog_names c ON c.artist_id = coalesce(good_id, s.artist_id)
WHERE model_rank = 10 AND position < 5
