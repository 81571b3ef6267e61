-- The winning alias of each misspelt id.
alias_map AS (
    SELECT bad_id, good_id
    FROM artist_aliases
    WHERE bad_id IS NOT NULL AND good_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bad_id ORDER BY line_no DESC) = 1
),

-- The winning name of each catalogued id.
catalog_names AS (
    SELECT artist_id, artist_name
    FROM artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY line_no DESC) = 1
),

-- The key of every name in the catalogue or the feed that has one.
keys_of_names AS (
    SELECT artist_name,
           CASE WHEN starts_with(tidy, 'the ') THEN substr(tidy, 5)
                WHEN ends_with(tidy, ', the') THEN left(tidy, -5)
                ELSE tidy END AS name_key
    FROM (
        SELECT artist_name,
               trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ') AS tidy
        FROM (SELECT artist_name FROM artists UNION SELECT artist_name FROM submissions)
    )
    WHERE name_key NOT IN ('', '[untitled]')
),

keyed_artists AS (
    SELECT artist_id, name_key, coalesce(good_id, artist_id) AS canonical_id
    FROM catalog_names
    JOIN keys_of_names USING (artist_name)
    LEFT JOIN alias_map ON bad_id = artist_id
),

complete_plays AS (
    SELECT user_id, artist_id, play_count
    FROM plays
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
),

submitted_audiences AS (
    SELECT artist_id, count(DISTINCT user_id) AS n_listeners FROM complete_plays GROUP BY ALL
),

canonical_plays AS (
    SELECT user_id, coalesce(good_id, artist_id) AS artist_id, play_count
    FROM complete_plays LEFT JOIN alias_map ON bad_id = artist_id
),

canonical_later_plays AS (
    SELECT user_id, coalesce(good_id, l.artist_id) AS artist_id, play_count
    FROM later_plays l LEFT JOIN alias_map ON bad_id = l.artist_id
    WHERE user_id IS NOT NULL AND l.artist_id IS NOT NULL AND play_count IS NOT NULL
),

links AS (
    SELECT DISTINCT user_id, artist_id FROM canonical_plays
),

later_links AS (
    SELECT DISTINCT user_id, artist_id FROM canonical_later_plays
),

split_rows AS (
    SELECT user_id, artist_id, play_count,
           CASE WHEN bucket < 40 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END
               AS split
    FROM (
        SELECT *, ('0x' || md5(concat_ws(':', 13, user_id, artist_id))[:8])::BIGINT % 100 AS bucket
        FROM canonical_plays
    )
),

split_names AS (
    SELECT unnest(['train', 'validation', 'test']) AS split
),

-- Every dump line with its fields, and the integer that each field spells, if any.
dump_fields AS (
    SELECT *, list_transform(fields, lambda field:
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN TRY_CAST(field AS BIGINT) END
    ) AS numbers
    FROM (
        SELECT 'play_lines' AS source, line_no, line,
               regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS fields
        FROM play_lines
        UNION ALL SELECT 'artist_lines', line_no, line, string_split(line, chr(9)) FROM artist_lines
        UNION ALL SELECT 'alias_lines', line_no, line, string_split(line, chr(9)) FROM alias_lines
    )
),

dumped_plays AS (
    SELECT line_no, numbers[1] AS user_id, numbers[2] AS artist_id, numbers[3] AS play_count
    FROM dump_fields
    WHERE source = 'play_lines' AND list_count(numbers[:3]) = 3
),

dumped_artists AS (
    SELECT line_no, numbers[1] AS artist_id, fields[2] AS artist_name
    FROM dump_fields
    WHERE source = 'artist_lines' AND numbers[1] IS NOT NULL AND len(fields) >= 2
),

dumped_aliases AS (
    SELECT line_no, numbers[1] AS bad_id, numbers[2] AS good_id
    FROM dump_fields
    WHERE source = 'alias_lines' AND list_count(numbers[:2]) = 2
),

-- Every user and artist of each stored model, with their score.
all_scores AS (
    SELECT model_rank, user_id, artist_id,
           list_dot_product(u.features::DOUBLE[], a.features::DOUBLE[]) AS score
    FROM user_factors u JOIN artist_factors a USING (model_rank)
),

ranked_scores AS (
    SELECT *, row_number() OVER by_score::INT - 1 AS position
    FROM all_scores
    WINDOW by_score AS (PARTITION BY model_rank, user_id ORDER BY score DESC, artist_id)
),

ranked_unplayed AS (
    SELECT *, row_number() OVER by_score::INT - 1 AS position
    FROM all_scores ANTI JOIN links USING (user_id, artist_id)
    WINDOW by_score AS (PARTITION BY model_rank, user_id ORDER BY score DESC, artist_id)
),

later_users AS (
    SELECT user_id, count(*) AS x FROM canonical_later_plays GROUP BY ALL
),

-- The catalogued, unplayed artists of each later user, best first.
ranked_candidates AS (
    SELECT model_rank, user_id, artist_id, score, x, later_links.user_id IS NOT NULL AS is_hit,
           row_number() OVER by_score::INT - 1 AS position
    FROM all_scores
    JOIN later_users USING (user_id)
    SEMI JOIN artists USING (artist_id)
    ANTI JOIN links USING (user_id, artist_id)
    LEFT JOIN later_links USING (user_id, artist_id)
    WINDOW by_score AS (PARTITION BY model_rank, user_id ORDER BY score DESC, artist_id)
),

user_overlaps AS (
    SELECT model_rank, user_id, x, coalesce(hits, 0) AS n_hits, n_hits / x AS overlap
    FROM user_factors
    JOIN later_users USING (user_id)
    LEFT JOIN (
        SELECT model_rank, user_id, count(*) AS hits
        FROM ranked_candidates
        WHERE is_hit AND position < x
        GROUP BY ALL
    ) USING (model_rank, user_id)
),

audiences AS (
    SELECT artist_id, count(*) AS n_listeners FROM links GROUP BY ALL
),

artist_neighbors AS (
    SELECT p.artist_id, neighbor_id, n_shared,
           n_shared / (own.n_listeners + other.n_listeners - n_shared) AS similarity,
           row_number() OVER (PARTITION BY p.artist_id ORDER BY similarity DESC, neighbor_id)::INT
               - 1 AS position
    FROM (
        SELECT a.artist_id, b.artist_id AS neighbor_id, count(*) AS n_shared
        FROM links a JOIN links b ON a.user_id = b.user_id AND a.artist_id != b.artist_id
        GROUP BY ALL
    ) p
    JOIN audiences own ON own.artist_id = p.artist_id
    JOIN audiences other ON other.artist_id = neighbor_id
    WHERE n_shared >= 5
    QUALIFY position < 10
),

-- Each submission once, its artist after one alias hop.
feed_plays AS (
    SELECT DISTINCT submission_id, user_id, coalesce(good_id, artist_id) AS artist_id, artist_name,
           played_at
    FROM submissions LEFT JOIN alias_map ON bad_id = artist_id
)
