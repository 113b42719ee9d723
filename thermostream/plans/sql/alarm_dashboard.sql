SELECT deviceId AS Sensor_No, time_bucket(INTERVAL '300 seconds', ts) AS interval_beginning,
       time_bucket(INTERVAL '300 seconds', ts) + INTERVAL '300 seconds' AS interval_end,
       count(*) AS No_of_alarms
FROM silver WHERE alarm AND ts IS NOT NULL
GROUP BY 1, 2, 3
