SELECT sequence_number, partition_id, enqueued_time, payload, ts AS "timestamp", device_id AS deviceId, temperature
FROM parsed
