SELECT l.l_id, l.Name, l.latitude, l.longitude,
       coalesce(s.sensors, 0) AS sensors, coalesce(a.alarms, 0) AS alarms
FROM locations l
LEFT JOIN (SELECT l_id, count(*) AS sensors FROM sensors GROUP BY 1) s ON s.l_id = l.l_id
LEFT JOIN (SELECT l_id, count(*) AS alarms FROM silver WHERE alarm GROUP BY 1) a ON a.l_id = l.l_id
