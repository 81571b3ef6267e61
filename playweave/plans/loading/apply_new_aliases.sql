WITH changes AS (
    SELECT bad_id, coalesce(good_id, bad_id) AS old_id, new_id
    FROM (SELECT bad_id, arg_max(good_id, line_no) AS new_id FROM dumped_aliases GROUP BY ALL)
    LEFT JOIN alias_map USING (bad_id)
    WHERE old_id != new_id
)
SELECT bad_id, old_id, new_id, count(play_count) AS n_rows,
       coalesce(sum(play_count), 0)::BIGINT AS moved_plays
FROM changes LEFT JOIN complete_plays ON artist_id = bad_id
GROUP BY ALL
