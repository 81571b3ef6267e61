WITH entries(artist_id, predicted, played, hit) AS (
    SELECT artist_id, 1, 0, is_hit::INT
    FROM ranked_candidates
    WHERE model_rank = 10 AND position < x
    UNION ALL
    SELECT artist_id, 0, 1, 0 FROM later_links ANTI JOIN links USING (user_id, artist_id)
)
SELECT coalesce(2 ** floor(log2(n_listeners)), 0)::BIGINT AS band,
       sum(predicted)::BIGINT AS n_predicted, sum(played)::BIGINT AS n_played,
       sum(hit)::BIGINT AS n_hits,
       n_hits / nullif(n_predicted, 0) AS precision, n_hits / nullif(n_played, 0) AS recall
FROM entries LEFT JOIN audiences USING (artist_id)
GROUP BY band
