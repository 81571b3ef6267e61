WITH listed AS (
    SELECT artist_id,
           artist_id IN (SELECT artist_id FROM artist_factors WHERE model_rank = 10) AS is_scorable
    FROM catalog_names
)
SELECT user_id, x, n_candidates, n_scorable, n_reachable, n_reachable / x AS best_overlap
FROM later_users u, LATERAL (
    SELECT count(*) AS n_candidates,
           count(*) FILTER (is_scorable) AS n_scorable,
           count(*) FILTER (is_scorable AND is_played_later) AS n_reachable
    FROM (
        SELECT *, artist_id IN (SELECT artist_id FROM later_links WHERE user_id = u.user_id)
                   AS is_played_later
        FROM listed
        WHERE artist_id NOT IN (SELECT artist_id FROM links WHERE user_id = u.user_id)
    )
)
