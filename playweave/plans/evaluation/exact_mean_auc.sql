-- The figure that approx_mean_auc estimates.
WITH user_aucs AS (
    SELECT model_rank, avg((sign(played.score - unplayed.score) + 1) / 2) AS auc
    FROM ranked_candidates played JOIN ranked_candidates unplayed USING (model_rank, user_id)
    WHERE played.is_hit AND NOT unplayed.is_hit
    GROUP BY model_rank, user_id
)
SELECT model_rank, count(*) AS n_users, avg(auc) AS mean_auc
FROM user_aucs
GROUP BY model_rank
