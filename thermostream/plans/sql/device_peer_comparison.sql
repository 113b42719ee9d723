WITH daily AS (
    SELECT v.deviceId, CAST(v.ts AS DATE) AS day, d.s_st_id AS st_id, count(*) AS readings, avg(v.temperature) AS mean_temp
    FROM silver v JOIN devices d ON v.deviceId = d.deviceId
    WHERE v.ts IS NOT NULL AND isfinite(v.temperature)
    GROUP BY ALL
)
SELECT a.deviceId, a.day, a.st_id, a.readings, a.mean_temp,
       count(b.deviceId) AS peers, median(b.mean_temp) AS peer_median, a.mean_temp - median(b.mean_temp) AS deviation
FROM daily a
LEFT JOIN daily b ON a.st_id = b.st_id AND a.day = b.day AND a.deviceId <> b.deviceId
GROUP BY a.deviceId, a.day, a.st_id, a.readings, a.mean_temp
