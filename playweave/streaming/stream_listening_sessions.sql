WITH marked AS (
    SELECT *, played_at > lag(played_at) OVER in_order + INTERVAL 30 MINUTE AS follows_gap
    FROM feed_plays
    WHERE user_id IS NOT NULL AND played_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY played_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY user_id ORDER BY played_at) AS number
    FROM marked
)
SELECT user_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_plays,
       count(DISTINCT artist_id) AS n_artists
FROM numbered
GROUP BY user_id, number
