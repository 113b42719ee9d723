SELECT partition_id, sequence_number, partition_key, device_id AS deviceId
FROM parsed
WHERE partition_key IS NOT NULL AND device_id IS NOT NULL AND partition_key <> CAST(device_id AS VARCHAR)
