WITH totals AS (
    SELECT user_id, artist_id, sum(play_count) AS total FROM canonical_plays GROUP BY ALL
), cells AS (
    SELECT model_rank, coalesce(total, 0) AS r, u.features::DOUBLE[] AS x, a.features::DOUBLE[] AS y
    FROM user_factors u
    JOIN artist_factors a USING (model_rank)
    LEFT JOIN totals USING (user_id, artist_id)
)
SELECT model_rank, count(*) AS n_cells, count(*) FILTER (r > 0) AS n_positive,
       fsum((1 + 0.01 * abs(r)::DOUBLE) * ((r > 0)::INT - list_dot_product(x, y)) ** 2) AS fit_loss,
       0.01 * fsum((r > 0)::INT * (list_dot_product(x, x) + list_dot_product(y, y))) AS penalty
FROM cells
GROUP BY model_rank
