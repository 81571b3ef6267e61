SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_deliveries,
       count(DISTINCT submission_id) AS n_submissions,
       count(DISTINCT submission_id) FILTER (received_at > played_at + INTERVAL 1 HOUR) AS n_late,
       count(DISTINCT submission_id) FILTER (played_at > received_at) AS n_ahead,
       count(DISTINCT submission_id)
           FILTER (user_id IS NULL OR artist_id IS NULL OR played_at IS NULL) AS n_incomplete
FROM submissions
GROUP BY hour_start
