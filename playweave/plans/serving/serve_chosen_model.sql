SELECT user_id, position, s.artist_id, score, artist_name,
       'Artist ' || position || ': ' || artist_name AS line, model_rank, model_score
FROM ranked_scores s
JOIN (
    SELECT model_rank, avg(overlap) AS model_score
    FROM user_overlaps
    GROUP BY model_rank
    ORDER BY model_score DESC, model_rank
    LIMIT 1
) USING (model_rank)
SEMI JOIN rec_requests USING (user_id)
LEFT JOIN alias_map ON bad_id = s.artist_id
LEFT JOIN catalog_names c ON c.artist_id = coalesce(good_id, s.artist_id)
WHERE position < 5
