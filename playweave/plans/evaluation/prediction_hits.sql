SELECT user_id, artist_id FROM ranked_candidates WHERE model_rank = 10 AND position < x AND is_hit
