WITH RECURSIVE edges(one, other) AS (
    SELECT bad_id, good_id FROM alias_map
    UNION ALL SELECT good_id, bad_id FROM alias_map
    UNION ALL SELECT a.artist_id, b.artist_id
              FROM keyed_artists a JOIN keyed_artists b USING (name_key)
), reached(artist_id, member) AS (
    SELECT one, one FROM (SELECT one FROM edges UNION SELECT artist_id FROM artists)
    UNION
    SELECT artist_id, other FROM reached JOIN edges ON one = member
)
SELECT artist_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY artist_id
