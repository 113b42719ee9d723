SELECT device_id AS deviceId, time_bucket(INTERVAL '1 hour', ts) AS window_start, count(*) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM bronze WHERE ts IS NOT NULL
GROUP BY 1, 2
