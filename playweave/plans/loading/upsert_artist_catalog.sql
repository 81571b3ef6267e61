WITH dump AS (
    SELECT artist_id, arg_max(artist_name, line_no) AS new_name FROM dumped_artists GROUP BY ALL
)
SELECT artist_id, c.artist_name AS old_name, coalesce(new_name, c.artist_name) AS artist_name,
       CASE WHEN c.artist_id IS NULL THEN 'inserted'
            WHEN dump.artist_id IS NULL THEN 'kept'
            WHEN c.artist_name = new_name THEN 'unchanged'
            ELSE 'renamed' END AS change_kind
FROM catalog_names c FULL JOIN dump USING (artist_id)
