WITH layouts(source, n_fields, n_integers) AS (
    VALUES ('play_lines', 3, 3), ('artist_lines', 2, 1), ('alias_lines', 2, 2)
), judged AS (
    SELECT source, line_no,
           CASE WHEN regexp_full_match(line, '[ \t\n\v\f\r]*') THEN 'blank'
                WHEN len(fields) < n_fields THEN 'short'
                WHEN list_count(numbers[:n_integers]) < n_integers THEN 'bad_number'
                WHEN len(fields) > n_fields THEN 'extra_fields'
                ELSE 'ok' END AS verdict
    FROM dump_fields JOIN layouts USING (source)
)
SELECT source, verdict, count(*) AS n_lines, min(line_no) AS first_line_no,
       verdict IN ('ok', 'extra_fields') AS is_accepted
FROM judged
GROUP BY source, verdict
