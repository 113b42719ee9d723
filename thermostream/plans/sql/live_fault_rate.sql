SELECT device_id AS deviceId, time_bucket(INTERVAL '1 hour', enqueued_time) AS window_start,
       count(*) AS messages, count(*) FILTER (WHERE temperature IS NULL) AS rejected,
       count(*) FILTER (WHERE temperature IS NULL) / count(*) AS reject_ratio
FROM parsed GROUP BY 1, 2
