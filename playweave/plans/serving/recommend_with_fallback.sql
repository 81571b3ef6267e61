WITH strangers AS (
    SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM user_factors WHERE model_rank = 10
)
SELECT user_id, position, artist_id, score, 'model' AS source
FROM ranked_unplayed SEMI JOIN rec_requests USING (user_id)
WHERE model_rank = 10 AND position < 5
UNION ALL
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY n_listeners DESC, artist_id)::INT - 1
           AS position,
       artist_id, n_listeners, 'popular'
FROM strangers s, LATERAL (
    SELECT * FROM audiences
    WHERE artist_id NOT IN (SELECT artist_id FROM links WHERE user_id = s.user_id)
)
QUALIFY position < 5
