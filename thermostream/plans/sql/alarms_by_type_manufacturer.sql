SELECT Sensor_Type, Manufacturer, count(*) AS readings,
       count(*) FILTER (WHERE high) AS high_alerts, count(*) FILTER (WHERE low) AS low_alerts
FROM silver GROUP BY 1, 2
