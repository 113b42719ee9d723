SELECT deviceId, count(*) AS readings,
       count(*) FILTER (WHERE high) AS high_alerts, count(*) FILTER (WHERE low) AS low_alerts,
       count(*) FILTER (WHERE alarm) / count(*) AS alert_ratio
FROM silver GROUP BY 1
