SELECT deviceId, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_seconds
FROM (
    SELECT device_id AS deviceId, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev
    FROM (SELECT DISTINCT device_id, ts FROM bronze WHERE device_id IS NOT NULL AND ts IS NOT NULL) t
) g
WHERE epoch_us(ts) - epoch_us(prev) > 1800000000
