SELECT coalesce(own.artist_id, bad_id) AS artist_id, own.artist_id IS NOT NULL AS is_listed,
       own.artist_name AS own_name, coalesce(good_id, own.artist_id) AS canonical_id,
       canonical.artist_name
FROM catalog_names own
FULL JOIN alias_map ON bad_id = own.artist_id
LEFT JOIN catalog_names canonical ON canonical.artist_id = coalesce(good_id, own.artist_id)
