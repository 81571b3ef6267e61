WITH stored AS (
    SELECT user_id, artist_id, sum(play_count)::BIGINT AS old_count FROM complete_plays GROUP BY ALL
), dump AS (
    SELECT user_id, artist_id, sum(play_count)::BIGINT AS new_count FROM dumped_plays GROUP BY ALL
)
SELECT user_id, artist_id, old_count, coalesce(new_count, old_count) AS play_count,
       CASE WHEN old_count IS NULL THEN 'inserted'
            WHEN new_count IS NULL THEN 'kept'
            WHEN old_count = new_count THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM stored FULL JOIN dump USING (user_id, artist_id)
