SELECT device_id AS deviceId, min(temperature) AS "min", max(temperature) AS "max", avg(temperature) AS mean
FROM parsed GROUP BY 1 ORDER BY 1 NULLS FIRST
