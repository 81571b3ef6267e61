SELECT user_id, position, artist_id, score, is_hit
FROM ranked_candidates
WHERE model_rank = 10 AND position < x
