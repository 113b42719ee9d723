SELECT device_id AS deviceId, count(*) AS n_readings FROM bronze GROUP BY 1 ORDER BY 1 NULLS FIRST
