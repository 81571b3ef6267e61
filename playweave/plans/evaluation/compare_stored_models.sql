SELECT count(*) AS n_users, count(*) FILTER (gain > 0) AS n_better,
       count(*) FILTER (gain < 0) AS n_worse, avg(gain) AS mean_gain,
       stddev_samp(gain) / sqrt(count(*)) AS standard_error
FROM (
    SELECT b.overlap - a.overlap AS gain
    FROM user_overlaps a JOIN user_overlaps b USING (user_id)
    WHERE a.model_rank = 10 AND b.model_rank = 20
)
