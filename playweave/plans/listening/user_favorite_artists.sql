WITH totals AS (
    SELECT user_id, artist_id, sum(play_count)::BIGINT AS total_plays
    FROM canonical_plays
    GROUP BY ALL
    HAVING total_plays > 0
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id)::INT - 1
           AS position,
       artist_id, artist_name, total_plays,
       total_plays / sum(total_plays) OVER (PARTITION BY user_id) AS play_share
FROM totals LEFT JOIN catalog_names USING (artist_id)
QUALIFY position < 5
