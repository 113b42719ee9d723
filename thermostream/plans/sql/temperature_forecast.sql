WITH hourly AS (
    SELECT device_id AS deviceId, epoch(time_bucket(INTERVAL '1 hour', ts))::BIGINT // 3600 AS hour,
           avg(temperature) AS hour_mean
    FROM bronze WHERE device_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(temperature)
    GROUP BY 1, 2
), fit AS (
    SELECT deviceId, count(*) AS n, max(hour) AS last_hour, avg(hour_mean) AS level,
           regr_slope(hour_mean, hour) AS slope, regr_intercept(hour_mean, hour) AS intercept
    FROM hourly GROUP BY 1
)
SELECT deviceId, to_timestamp((last_hour + 1) * 3600)::TIMESTAMP AS forecast_hour,
       CASE WHEN n >= 3 AND slope IS NOT NULL THEN intercept + slope * (last_hour + 1) ELSE level END AS forecast_mean_temp,
       CASE WHEN n >= 3 THEN slope END AS trend_per_hour,
       CAST(n AS INTEGER) AS history_hours
FROM fit
