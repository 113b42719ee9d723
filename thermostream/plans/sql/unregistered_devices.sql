SELECT device_id AS deviceId, count(*) AS n_readings, min(ts) AS first_seen, max(ts) AS last_seen
FROM bronze
WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT deviceId FROM devices)
GROUP BY 1
