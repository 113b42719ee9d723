SELECT device_id AS deviceId, count(*) AS ahead_readings,
       max((epoch_us(ts) - epoch_us(enqueued_time)) / 1e6) AS max_ahead_seconds
FROM bronze
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND ts > enqueued_time
GROUP BY 1
