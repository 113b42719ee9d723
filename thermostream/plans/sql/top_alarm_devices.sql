SELECT CAST(row_number() OVER (ORDER BY alarms DESC, deviceId ASC) AS INTEGER) AS rank, deviceId, alarms
FROM (SELECT deviceId, count(*) AS alarms FROM silver WHERE alarm GROUP BY 1) a
ORDER BY alarms DESC, deviceId ASC
LIMIT 10
