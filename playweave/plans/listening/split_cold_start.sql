WITH marked AS (
    SELECT *,
           user_id NOT IN (SELECT user_id FROM split_rows WHERE split = 'train') AS cold_user,
           artist_id NOT IN (SELECT artist_id FROM split_rows WHERE split = 'train') AS cold_artist,
           artist_id NOT IN (SELECT artist_id FROM artists) AS unlisted
    FROM split_rows
)
SELECT split, count(user_id) AS n_rows,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT user_id) FILTER (cold_user) AS n_cold_users,
       count(DISTINCT artist_id) FILTER (cold_artist) AS n_cold_artists,
       count(*) FILTER (cold_user OR cold_artist OR unlisted) AS n_unreachable_rows
FROM split_names LEFT JOIN marked USING (split)
WHERE split != 'train'
GROUP BY split
