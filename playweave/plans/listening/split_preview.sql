SELECT split,
       row_number() OVER (PARTITION BY split ORDER BY user_id, artist_id, play_count)::INT - 1
           AS position,
       user_id, artist_id, play_count
FROM split_rows
QUALIFY position < 3
