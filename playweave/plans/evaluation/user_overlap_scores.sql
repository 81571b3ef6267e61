SELECT u.user_id, u.x, n_hits, overlap
FROM later_users u LEFT JOIN user_overlaps o ON o.user_id = u.user_id AND model_rank = 10
