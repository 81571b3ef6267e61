WITH everyone AS (
    SELECT count(DISTINCT user_id) AS n, greatest(20, n / 100) AS support FROM links
), frequent AS (
    SELECT user_id, artist_id
    FROM links JOIN audiences USING (artist_id)
    WHERE n_listeners >= (SELECT support FROM everyone)
), pair_users AS (
    SELECT user_id, a.artist_id AS first_id, b.artist_id AS second_id,
           count(*) OVER (PARTITION BY a.artist_id, b.artist_id) AS n_both
    FROM frequent a JOIN frequent b USING (user_id)
    WHERE a.artist_id < b.artist_id
    QUALIFY n_both >= (SELECT support FROM everyone)
)
SELECT first_id, second_id, artist_id AS implied_id, count(*) AS n_users,
       n_users / n_both AS confidence,
       confidence / (n_listeners / (SELECT n FROM everyone)) AS lift
FROM pair_users JOIN frequent USING (user_id) JOIN audiences USING (artist_id)
WHERE artist_id NOT IN (first_id, second_id)
GROUP BY first_id, second_id, artist_id, n_both, n_listeners
HAVING n_users >= (SELECT support FROM everyone) AND confidence >= 0.5
