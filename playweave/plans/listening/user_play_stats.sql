SELECT user_id, sum(play_count)::BIGINT AS total_plays, count(*) AS n_rows,
       count(DISTINCT artist_id) AS n_artists, floor(total_plays / n_rows)::BIGINT AS mean_plays
FROM canonical_plays
GROUP BY user_id
