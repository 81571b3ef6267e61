SELECT user_id, position, artist_id, score
FROM ranked_unplayed
WHERE model_rank = 10 AND position < 5
