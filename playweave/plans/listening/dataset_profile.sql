WITH breadths AS (SELECT count(*) AS breadth FROM links GROUP BY user_id)
SELECT count(*) AS n_rows,
       coalesce(sum(play_count), 0)::BIGINT AS total_plays,
       count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT (user_id, artist_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_artists, 0) AS density,
       (SELECT count(*) FROM audiences WHERE n_listeners = 1) AS n_single_listener_artists,
       (SELECT median(breadth) FROM breadths) AS median_artists,
       (SELECT max(breadth) FROM breadths) AS max_artists
FROM canonical_plays
