SELECT user_id, artist_id, played_at AS first_played_at, submission_id
FROM feed_plays ANTI JOIN links USING (user_id, artist_id)
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND played_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, artist_id ORDER BY played_at, submission_id) = 1
