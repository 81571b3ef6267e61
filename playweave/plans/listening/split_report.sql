WITH listed AS (
    SELECT split, count(*) AS size,
           list(format('({}, {}, {})', user_id, artist_id, play_count)
                ORDER BY user_id, artist_id, play_count) AS texts
    FROM split_rows
    GROUP BY split
)
SELECT split, coalesce(size, 0) AS n_rows,
       concat('[', array_to_string(texts[:3], ', '), ']') AS preview
FROM split_names LEFT JOIN listed USING (split)
