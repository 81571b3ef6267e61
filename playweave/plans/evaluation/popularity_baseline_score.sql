WITH train AS (
    SELECT DISTINCT user_id, artist_id FROM split_rows WHERE split = 'train'
), chart AS (
    SELECT artist_id, count(*) AS n_listeners
    FROM train SEMI JOIN artists USING (artist_id)
    GROUP BY ALL
), candidates AS (
    SELECT user_id, artist_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n_listeners DESC, artist_id) AS place
    FROM (SELECT DISTINCT user_id FROM train) u, LATERAL (
        SELECT * FROM chart
        WHERE artist_id NOT IN (SELECT artist_id FROM train WHERE user_id = u.user_id)
    )
), heldout AS (
    SELECT *, count(*) OVER (PARTITION BY split, user_id) AS x FROM split_rows
), users AS (
    SELECT split, user_id, user_id IN (SELECT user_id FROM train) AS is_known,
           count(DISTINCT artist_id) FILTER (place <= x) / count(*) AS overlap
    FROM heldout LEFT JOIN candidates USING (user_id, artist_id)
    GROUP BY split, user_id
)
SELECT split, avg(overlap) FILTER (is_known) AS score, count(*) FILTER (is_known) AS n_users,
       count(*) FILTER (NOT is_known) AS n_cold_users
FROM split_names LEFT JOIN users USING (split)
WHERE split != 'train'
GROUP BY split
