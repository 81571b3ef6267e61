SELECT user_id, artist_id FROM canonical_plays
