SELECT device_id AS deviceId, max(ts) AS last_time,
       arg_max(temperature, (epoch_us(ts), CASE WHEN isnan(temperature) THEN 'Infinity'::DOUBLE ELSE temperature END, isnan(temperature))) AS last_temperature,
       count(*) AS readings
FROM bronze WHERE device_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
