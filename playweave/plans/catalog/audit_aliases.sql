SELECT a.bad_id, a.good_id,
       (SELECT count(good_id) FROM artist_aliases WHERE bad_id = a.bad_id) AS n_entries,
       (SELECT count(DISTINCT good_id) FROM artist_aliases WHERE bad_id = a.bad_id) AS n_targets,
       CASE WHEN a.good_id = a.bad_id THEN 'self'
            WHEN onward.good_id != a.good_id THEN 'chained'
            ELSE 'direct' END AS kind,
       a.good_id IN (SELECT artist_id FROM artists) AS target_listed,
       (SELECT count(*) FROM complete_plays WHERE artist_id = a.bad_id) AS n_play_rows
FROM alias_map a LEFT JOIN alias_map onward ON onward.bad_id = a.good_id
