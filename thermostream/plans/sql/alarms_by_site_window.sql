SELECT l_id, Name, time_bucket(INTERVAL '1 hour', ts) AS window_start,
       count(*) AS alarms, count(DISTINCT deviceId) AS devices
FROM silver WHERE alarm AND ts IS NOT NULL
GROUP BY 1, 2, 3
