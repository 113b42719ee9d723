WITH sent AS (
    SELECT device_id AS deviceId, count(*) AS messages,
           count(*) FILTER (WHERE temperature IS NOT NULL) AS readings,
           max(ts) FILTER (WHERE temperature IS NOT NULL) AS last_reading,
           count(*) FILTER (WHERE temperature IS NULL) / count(*) AS fault_rate
    FROM parsed WHERE device_id IS NOT NULL GROUP BY 1
), alarmed AS (
    SELECT deviceId, count(*) FILTER (WHERE alarm) AS alarms,
           count(*) FILTER (WHERE alarm) / count(*) AS alert_ratio
    FROM silver GROUP BY 1
), times AS (
    SELECT DISTINCT device_id AS deviceId, ts FROM bronze WHERE device_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT deviceId, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY deviceId ORDER BY ts))) / 1e6 AS gap
    FROM times
), silences AS (
    SELECT deviceId, count(*) AS outages, sum(gap) AS outage_seconds FROM gaps WHERE gap > 1800 GROUP BY 1
)
SELECT d.deviceId, d.s_st_id, d.l_id,
       coalesce(s.messages, 0) AS messages, coalesce(s.readings, 0) AS readings, s.last_reading,
       s.fault_rate, coalesce(a.alarms, 0) AS alarms, a.alert_ratio,
       coalesce(g.outages, 0) AS outages, coalesce(g.outage_seconds, 0.0) AS outage_seconds
FROM devices d
LEFT JOIN sent s ON s.deviceId = d.deviceId
LEFT JOIN alarmed a ON a.deviceId = d.deviceId
LEFT JOIN silences g ON g.deviceId = d.deviceId
