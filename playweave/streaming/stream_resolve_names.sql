WITH directory AS (
    SELECT name_key, count(DISTINCT canonical_id) AS n_meanings,
           first(canonical_id ORDER BY coalesce(n_listeners, 0) DESC, canonical_id) AS best_id
    FROM keyed_artists LEFT JOIN submitted_audiences a ON a.artist_id = canonical_id
    GROUP BY name_key
)
SELECT submission_id, best_id AS artist_id, coalesce(n_meanings, 0) AS n_matches
FROM feed_plays f
LEFT JOIN keys_of_names USING (artist_name)
LEFT JOIN directory USING (name_key)
WHERE f.artist_id IS NULL
