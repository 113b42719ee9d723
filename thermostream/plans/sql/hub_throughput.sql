SELECT partition_id, time_bucket(INTERVAL '1 minute', enqueued_time) AS window_start,
       count(*) AS messages, sum(coalesce(octet_length(body), 0))::BIGINT AS bytes
FROM parsed GROUP BY 1, 2
