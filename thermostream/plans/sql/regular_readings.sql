SELECT device_id AS "deviceId", grid_time, max(temperature) AS temperature, ts AS reading_time
FROM (
    SELECT device_id, ts, temperature, grid_time, max(ts) OVER (PARTITION BY device_id, grid_time) AS latest
    FROM (
        SELECT device_id, ts, temperature,
               unnest(range(time_bucket(INTERVAL '5 minutes', ts), ts + INTERVAL '30 minutes', INTERVAL '5 minutes')) AS grid_time
        FROM bronze
        WHERE device_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(temperature)
    )
    WHERE grid_time >= ts
)
WHERE ts = latest
GROUP BY device_id, grid_time, ts
