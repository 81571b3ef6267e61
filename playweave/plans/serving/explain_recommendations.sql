WITH lists AS (
    SELECT user_id, position, artist_id
    FROM ranked_unplayed SEMI JOIN rec_requests USING (user_id)
    WHERE model_rank = 10 AND position < 5
), vectors AS (
    SELECT artist_id, features::DOUBLE[] AS v
    FROM artist_factors
    WHERE model_rank = 10 AND list_dot_product(v, v) > 0
), reasons AS (
    SELECT user_id, position, links.artist_id AS because_id,
           list_cosine_similarity(recommended.v, played.v) AS similarity
    FROM lists
    JOIN links USING (user_id)
    JOIN vectors recommended ON recommended.artist_id = lists.artist_id
    JOIN vectors played ON played.artist_id = links.artist_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, position ORDER BY round(similarity, 9) DESC, because_id
    ) = 1
)
SELECT * FROM lists LEFT JOIN reasons USING (user_id, position)
