SELECT split, count(user_id) AS n_rows
FROM split_names LEFT JOIN split_rows USING (split)
GROUP BY split
