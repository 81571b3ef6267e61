SELECT user_id, artist_id, play_count, split FROM split_rows
