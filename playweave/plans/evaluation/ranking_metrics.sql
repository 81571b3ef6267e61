WITH users AS (
    SELECT user_id, count(*) AS t, unnest([5, 10, 20]) AS k
    FROM later_links ANTI JOIN links USING (user_id, artist_id)
    WHERE user_id IN (SELECT user_id FROM user_factors WHERE model_rank = 10)
    GROUP BY user_id
), rated AS (
    SELECT k, t, count(position) AS hits,
           coalesce(sum(1 / log2(position + 2)), 0) AS gain,
           list_sum([1 / log2(i + 2) FOR i IN range(least(k, t))]) AS ideal_gain,
           coalesce(1 / min(position + 1), 0) AS reciprocal_rank
    FROM users u
    LEFT JOIN ranked_candidates c
        ON c.user_id = u.user_id AND model_rank = 10 AND is_hit AND position < k
    GROUP BY u.user_id, k, t
)
SELECT k, count(t) AS n_users, avg(hits / k) AS mean_precision, avg(hits / t) AS mean_recall,
       avg(gain / ideal_gain) AS mean_ndcg, avg(reciprocal_rank) AS mean_reciprocal_rank
FROM (SELECT unnest([5, 10, 20]) AS k) LEFT JOIN rated USING (k)
GROUP BY k
