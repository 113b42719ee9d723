SELECT l_id, Name, City, count(DISTINCT deviceId) AS devices, count(*) AS readings,
       count(*) FILTER (WHERE alarm) AS alarms,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean_temp
FROM silver GROUP BY 1, 2, 3
