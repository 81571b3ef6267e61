WITH requests AS (
    SELECT DISTINCT * FROM rec_requests
    WHERE user_id IN (SELECT user_id FROM user_factors WHERE model_rank = 10)
), lists AS (
    SELECT DISTINCT user_id, coalesce(good_id, artist_id) AS listed_id
    FROM ranked_scores LEFT JOIN alias_map ON bad_id = artist_id
    WHERE model_rank = 10 AND position < 5
)
SELECT request_id, r.user_id, count(artist_id) AS n_plays, count(listed_id) AS n_recommended_plays,
       min(played_at) FILTER (listed_id IS NOT NULL) AS converted_at
FROM requests r
LEFT JOIN feed_plays f
    ON f.user_id = r.user_id
    AND played_at >= requested_at AND played_at < requested_at + INTERVAL 1 HOUR
LEFT JOIN lists ON lists.user_id = r.user_id AND listed_id = artist_id
GROUP BY ALL
