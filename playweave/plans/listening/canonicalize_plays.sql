SELECT user_id, artist_id AS raw_artist_id, coalesce(good_id, artist_id) AS artist_id, play_count
FROM plays LEFT JOIN alias_map ON bad_id = artist_id
