SELECT deviceId, "timestamp", temperature, prev_temperature,
       temperature - prev_temperature AS delta,
       (epoch_us("timestamp") - epoch_us(prev_ts)) / 1e6 AS seconds_since_prev
FROM (
    SELECT device_id AS deviceId, ts AS "timestamp", temperature,
           lag(temperature) OVER w AS prev_temperature, lag(ts) OVER w AS prev_ts
    FROM bronze
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(temperature)
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, temperature)
) d
