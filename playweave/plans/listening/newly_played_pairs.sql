SELECT user_id, artist_id FROM later_links EXCEPT SELECT user_id, artist_id FROM links
