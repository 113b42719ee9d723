SELECT deviceId, window_start, window_start + INTERVAL '900 seconds' AS window_end, count(*) AS alarms
FROM (
    SELECT deviceId, time_bucket(INTERVAL '300 seconds', ts) - INTERVAL '300 seconds' * k AS window_start
    FROM silver, range(3) AS r(k)
    WHERE alarm AND ts IS NOT NULL
) w
GROUP BY 1, 2
