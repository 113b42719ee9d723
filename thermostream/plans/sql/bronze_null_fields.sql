SELECT count(*) AS bronze_rows,
       count(*) FILTER (WHERE ts IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE device_id IS NULL) AS null_device,
       count(*) FILTER (WHERE isnan(temperature)) AS nan_temperature
FROM bronze
