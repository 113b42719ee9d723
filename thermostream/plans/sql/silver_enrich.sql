SELECT l_id, deviceId, ts AS "timestamp", temperature, Sensor_Type, Manufacturer,
       min_accept_temp, max_accept_temp, Name, City, latitude, longitude,
       high AS Temp_high_alert, low AS Temp_low_alert
FROM silver
