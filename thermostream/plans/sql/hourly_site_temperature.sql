SELECT l_id, time_bucket(INTERVAL '1 hour', ts) AS window_start, count(*) AS readings,
       avg(temperature) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM silver WHERE ts IS NOT NULL AND NOT isnan(temperature)
GROUP BY 1, 2
