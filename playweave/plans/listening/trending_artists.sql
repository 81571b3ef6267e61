WITH counts AS (
    SELECT artist_id, count(*) AS n, count(*) FILTER (is_later) AS n_later,
           sum(n_later) OVER () / sum(n) OVER () AS p
    FROM (SELECT *, FALSE AS is_later FROM links UNION ALL SELECT *, TRUE FROM later_links)
    GROUP BY artist_id
)
SELECT artist_id, n - n_later AS n_listeners, n_later AS n_later_listeners,
       (n_later - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS trend, artist_name
FROM counts LEFT JOIN catalog_names USING (artist_id)
