SELECT device_id AS deviceId, count(*) AS approx_messages
FROM parsed WHERE device_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM messages)
