SELECT avg(overlap) AS score, count(*) AS n_users,
       (SELECT count(*) FROM later_users) - count(*) AS n_cold_users
FROM user_overlaps
WHERE model_rank = 10
