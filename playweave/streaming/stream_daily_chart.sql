WITH counts AS (
    SELECT make_timestamp(epoch_us(played_at))::DATE AS play_date, artist_id,
           count(DISTINCT user_id) AS n_listeners, count(*) AS n_plays
    FROM feed_plays
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND played_at IS NOT NULL
    GROUP BY ALL
)
SELECT play_date, row_number() OVER chart::INT - 1 AS position, artist_id, artist_name,
       n_listeners, n_plays
FROM counts LEFT JOIN catalog_names USING (artist_id)
WINDOW chart AS (PARTITION BY play_date ORDER BY n_listeners DESC, n_plays DESC, artist_id)
QUALIFY position < 10
