WITH RECURSIVE walks(start, path) AS (
    SELECT bad_id, [bad_id] FROM alias_map
    UNION ALL
    SELECT start, list_append(path, good_id)
    FROM walks JOIN alias_map ON bad_id = path[-1]
    WHERE NOT list_contains(path, good_id)
), longest AS (
    SELECT start, arg_max(path, len(path)) AS path FROM walks GROUP BY start
)
SELECT start AS bad_id,
       coalesce(list_min(path[list_position(path, good_id):]), path[-1]) AS final_id,
       CASE WHEN good_id IS NULL THEN len(path)::INT - 1 END AS hops,
       good_id IS NOT NULL AS is_looped
FROM longest LEFT JOIN alias_map a ON a.bad_id = path[-1] AND a.bad_id != good_id
