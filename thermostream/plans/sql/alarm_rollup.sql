SELECT CAST(ts AS DATE) AS day,
       CASE WHEN GROUPING(deviceId) = 0 THEN 'device' WHEN GROUPING(l_id) = 0 THEN 'site' ELSE 'all' END AS level,
       l_id, deviceId, count(*) AS readings, count(*) FILTER (WHERE alarm) AS alarms
FROM silver WHERE ts IS NOT NULL
GROUP BY GROUPING SETS ((CAST(ts AS DATE), l_id, deviceId), (CAST(ts AS DATE), l_id), (CAST(ts AS DATE)))
