WITH long_keys AS (
    SELECT * FROM keyed_artists WHERE length(name_key) >= 5
), edits AS (
    SELECT *,
           left(name_key, i - 1) || substr(name_key, i + 1) AS deleted,
           left(name_key, i - 1) || name_key[i + 1] || name_key[i] || substr(name_key, i + 2)
               AS swapped
    FROM (SELECT *, unnest(generate_series(1, length(name_key))) AS i FROM long_keys)
), matches(one, other, edit_kind) AS (
    SELECT name_key, deleted, 'length' FROM edits
    UNION SELECT name_key, swapped, 'swap' FROM edits WHERE name_key < swapped
    UNION SELECT a.name_key, b.name_key, 'replace'
          FROM edits a JOIN edits b USING (i, deleted)
          WHERE a.name_key < b.name_key
)
SELECT least(a.artist_id, b.artist_id) AS artist_id, greatest(a.artist_id, b.artist_id) AS other_id,
       edit_kind, a.canonical_id = b.canonical_id AS is_known
FROM matches JOIN long_keys a ON a.name_key = one JOIN long_keys b ON b.name_key = other
