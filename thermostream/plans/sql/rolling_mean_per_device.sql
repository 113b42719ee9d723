SELECT device_id AS deviceId, ts AS "timestamp", temperature,
       avg(temperature) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS rolling_count
FROM bronze
WHERE device_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(temperature)
WINDOW w AS (PARTITION BY device_id ORDER BY ts, temperature ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
