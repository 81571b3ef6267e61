SELECT line_no, user_id, artist_id AS raw_artist_id, coalesce(good_id, artist_id) AS artist_id,
       play_count
FROM dumped_plays
LEFT JOIN (SELECT bad_id, arg_max(good_id, line_no) AS good_id FROM dumped_aliases GROUP BY ALL)
    ON bad_id = artist_id
