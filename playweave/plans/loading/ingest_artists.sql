SELECT line_no, artist_id, artist_name FROM dumped_artists
