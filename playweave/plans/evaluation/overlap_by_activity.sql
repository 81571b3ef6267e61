WITH bands AS (
    SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS power FROM complete_plays GROUP BY ALL
)
SELECT coalesce(power, 0) AS band, count(*) AS n_users, count(*) FILTER (n_hits > 0) AS n_users_hit,
       avg(overlap) AS mean_overlap, sum(n_hits) / sum(x) AS pooled_overlap
FROM user_overlaps LEFT JOIN bands USING (user_id)
WHERE model_rank = 10
GROUP BY band
