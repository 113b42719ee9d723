SELECT reason, count(*) AS rows, count(DISTINCT device_id) AS devices
FROM (
    SELECT device_id,
           CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty'
                WHEN ts IS NULL AND device_id IS NULL AND temperature IS NULL THEN 'malformed'
                ELSE 'bad_temperature' END AS reason
    FROM quarantine
) q
GROUP BY reason
