SELECT (SELECT count(*) FROM plays) AS n_rows,
       (SELECT count(*) FROM plays) - count(*) AS n_null_rows,
       count(*) FILTER (play_count <= 0) AS n_nonpositive,
       count(*) - count(DISTINCT (user_id, p.artist_id, play_count)) AS n_repeated_rows,
       count(*) - count(DISTINCT (user_id, p.artist_id)) AS n_repeated_pairs,
       count(*) FILTER (good_id != bad_id) AS n_aliased,
       count(DISTINCT (user_id, p.artist_id)) - (SELECT count(*) FROM links) AS n_collapsed_pairs,
       count(*) FILTER (c.artist_id IS NULL) AS n_unlisted
FROM complete_plays p
LEFT JOIN alias_map ON bad_id = p.artist_id
LEFT JOIN catalog_names c ON c.artist_id = coalesce(good_id, p.artist_id)
