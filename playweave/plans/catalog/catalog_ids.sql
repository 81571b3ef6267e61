SELECT DISTINCT artist_id FROM artists
