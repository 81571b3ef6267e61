SELECT user_id, artist_id, count(*) AS play_count, max(played_at) AS last_played_at
FROM feed_plays
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
GROUP BY ALL
