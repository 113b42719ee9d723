SELECT l_id, deviceId, alarms, CAST(dense_rank() OVER (PARTITION BY l_id ORDER BY alarms DESC) AS INTEGER) AS rank
FROM (SELECT l_id, deviceId, count(*) FILTER (WHERE alarm) AS alarms FROM silver GROUP BY 1, 2) a
