WITH lists AS (
    SELECT model_rank, user_id, coalesce(best, []) AS ids
    FROM user_factors
    LEFT JOIN (
        SELECT model_rank, user_id, list(artist_id ORDER BY position) AS best
        FROM ranked_scores
        WHERE position < 5
        GROUP BY ALL
    ) USING (model_rank, user_id)
)
SELECT user_id, len(list_intersect(a.ids, b.ids))::INT AS n_kept,
       [id FOR id IN b.ids IF NOT list_contains(a.ids, id)] AS added_ids,
       [id FOR id IN a.ids IF NOT list_contains(b.ids, id)] AS dropped_ids,
       coalesce(a.ids[1] = b.ids[1], FALSE) AS same_first
FROM lists a JOIN lists b USING (user_id)
WHERE a.model_rank = 10 AND b.model_rank = 20
