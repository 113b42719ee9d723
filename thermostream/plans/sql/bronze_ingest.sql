SELECT ts AS "timestamp", device_id AS deviceId, temperature FROM bronze
