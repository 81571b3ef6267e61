SELECT user_id, list(artist_id ORDER BY artist_id) AS artist_ids, count(*) AS n_rows
FROM canonical_plays
GROUP BY user_id
