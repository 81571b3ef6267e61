SELECT artist_id, name_key,
       first(artist_id) OVER standing AS proposed_id,
       count(*) OVER (PARTITION BY name_key) AS group_size,
       first(canonical_id) OVER standing = canonical_id AS is_known
FROM keyed_artists LEFT JOIN submitted_audiences USING (artist_id)
WINDOW standing AS (PARTITION BY name_key ORDER BY coalesce(n_listeners, 0) DESC, artist_id)
QUALIFY artist_id != proposed_id
