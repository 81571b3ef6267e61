SELECT user_id, page, list(artist_id ORDER BY artist_id) AS artist_ids, count(*) AS n_rows
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY artist_id) - 1) // 500 AS page
    FROM canonical_plays
)
GROUP BY user_id, page
