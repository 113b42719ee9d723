SELECT deviceId, CAST(ts AS DATE) AS day, count(*) AS readings,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp,
       count(*) FILTER (WHERE high) AS high_alerts, count(*) FILTER (WHERE low) AS low_alerts
FROM silver WHERE ts IS NOT NULL
GROUP BY 1, 2
