WITH readings AS (
    SELECT device_id AS deviceId, ts, temperature FROM bronze
    WHERE device_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(temperature)
), baseline AS (
    SELECT deviceId, avg(temperature) AS m, stddev_pop(temperature) AS sd FROM readings GROUP BY 1
)
SELECT r.deviceId, r.ts AS "timestamp", r.temperature, (r.temperature - b.m) / b.sd AS z
FROM readings r JOIN baseline b USING (deviceId)
WHERE b.sd > 0 AND abs(r.temperature - b.m) > 3 * b.sd
