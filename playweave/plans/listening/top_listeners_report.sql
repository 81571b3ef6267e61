SELECT row_number() OVER (ORDER BY sum(play_count) DESC, user_id)::INT - 1 AS position,
       user_id,
       sum(play_count)::BIGINT AS total_plays,
       floor(total_plays / count(*))::BIGINT AS mean_plays,
       format('User {} has a total play count of {} and a mean play count of {}.',
              user_id, total_plays, mean_plays) AS line
FROM complete_plays
GROUP BY user_id
QUALIFY position < 3
