SELECT ts AS "timestamp", strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS event_time_text
FROM bronze WHERE ts IS NOT NULL
