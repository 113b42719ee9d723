SELECT deviceId AS Sensor_No, time_bucket(INTERVAL '1 day', ts) AS interval_beginning,
       time_bucket(INTERVAL '1 day', ts) + INTERVAL '1 day' AS interval_end,
       count(*) AS No_of_alarms
FROM silver WHERE alarm AND ts IS NOT NULL
GROUP BY 1, 2, 3
