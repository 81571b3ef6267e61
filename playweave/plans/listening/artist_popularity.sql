WITH totals AS (
    SELECT artist_id, count(DISTINCT user_id) AS n_listeners, sum(play_count)::BIGINT AS total_plays
    FROM canonical_plays
    GROUP BY ALL
)
SELECT artist_id, artist_name, n_listeners, total_plays, row_number() OVER chart - 1 AS position,
       sum(n_listeners) OVER chart / sum(n_listeners) OVER () AS cumulative_share
FROM totals LEFT JOIN catalog_names USING (artist_id)
WINDOW chart AS (ORDER BY n_listeners DESC, total_plays DESC, artist_id)
