WITH merged AS (
    SELECT user_id, coalesce(good_id, s.artist_id) AS artist_id,
           first(score ORDER BY coalesce(good_id != bad_id, FALSE), s.artist_id) AS score
    FROM all_scores s LEFT JOIN alias_map ON bad_id = s.artist_id
    WHERE model_rank = 10
    GROUP BY 1, 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)::INT - 1 AS position,
       artist_id, score, artist_name
FROM merged JOIN catalog_names USING (artist_id) ANTI JOIN links USING (user_id, artist_id)
WHERE trim(artist_name, ' ') != '' AND artist_name != '[untitled]'
QUALIFY position < 5
