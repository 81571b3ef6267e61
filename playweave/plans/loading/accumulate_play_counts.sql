SELECT user_id, artist_id,
       (sum(play_count) FILTER (NOT is_later))::BIGINT AS old_count,
       (sum(play_count) FILTER (is_later))::BIGINT AS added_count,
       sum(play_count)::BIGINT AS play_count
FROM (
    SELECT *, FALSE AS is_later FROM canonical_plays
    UNION ALL SELECT *, TRUE FROM canonical_later_plays
)
GROUP BY ALL
