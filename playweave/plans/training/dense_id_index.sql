SELECT side, id, row_number() OVER (PARTITION BY side ORDER BY id)::INT - 1 AS dense_id,
       count(*) AS n_rows
FROM (
    SELECT 'user' AS side, user_id AS id FROM canonical_plays
    UNION ALL SELECT 'artist', artist_id FROM canonical_plays
)
GROUP BY side, id
