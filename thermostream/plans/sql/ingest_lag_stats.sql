SELECT partition_id, time_bucket(INTERVAL '1 hour', enqueued_time) AS window_start, count(*) AS readings,
       min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM (
    SELECT partition_id, enqueued_time, (epoch_us(enqueued_time) - epoch_us(ts)) / 1e6 AS lag
    FROM bronze WHERE ts IS NOT NULL
) l
GROUP BY 1, 2
