SELECT user_id, sum(play_count)::BIGINT AS total_plays, count(*) AS n_rows,
       floor(total_plays / n_rows)::BIGINT AS mean_plays
FROM complete_plays
GROUP BY user_id
