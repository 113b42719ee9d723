WITH ordered AS (
    SELECT deviceId, ts, lag(ts) OVER (PARTITION BY deviceId ORDER BY ts) AS prev
    FROM silver WHERE alarm AND ts IS NOT NULL
), numbered AS (
    SELECT deviceId, ts,
           sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY deviceId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM ordered
)
SELECT deviceId, min(ts) AS first_alarm, max(ts) AS last_alarm, count(*) AS alarms,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM numbered GROUP BY deviceId, episode
