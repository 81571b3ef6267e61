WITH heaviest AS (
    SELECT user_id, row_number() OVER (ORDER BY sum(play_count) DESC, user_id)::INT - 1 AS position
    FROM complete_plays
    GROUP BY user_id
    QUALIFY position < 50
)
SELECT position, user_id, p.artist_id, play_count, coalesce(good_id, p.artist_id) AS canonical_id,
       artist_name
FROM complete_plays p
JOIN heaviest USING (user_id)
LEFT JOIN alias_map ON bad_id = p.artist_id
LEFT JOIN catalog_names c ON c.artist_id = coalesce(good_id, p.artist_id)
