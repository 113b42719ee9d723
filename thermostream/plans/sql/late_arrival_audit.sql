SELECT partition_id, sequence_number, device_id AS deviceId, ts AS event_time, high_water,
       (epoch_us(high_water) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM (
    SELECT *, max(ts) OVER (ORDER BY enqueued_time, partition_id, sequence_number
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
    FROM bronze WHERE ts IS NOT NULL
) a
WHERE epoch_us(high_water) - epoch_us(ts) > 1800000000
