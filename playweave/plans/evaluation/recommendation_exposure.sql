WITH exposures AS (
    SELECT model_rank, count(*) AS n_users, count(*) FILTER (position < 5) AS e,
           row_number() OVER (PARTITION BY model_rank ORDER BY e) AS i,
           count(*) OVER (PARTITION BY model_rank) AS n
    FROM ranked_scores
    GROUP BY model_rank, artist_id
)
SELECT model_rank, n_users, n AS n_artists, count(*) FILTER (e > 0) AS n_recommended,
       n_recommended / n AS coverage, max(e) AS max_exposure,
       sum((2 * i - n - 1) * e) / (n * sum(e)) AS gini
FROM exposures
GROUP BY model_rank, n_users, n
