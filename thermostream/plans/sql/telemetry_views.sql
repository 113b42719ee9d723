-- Shared steps of the telemetry pipeline, as DuckDB common table expressions.
WITH decoded AS (
    SELECT sequence_number, partition_id, CAST(enqueued_time AS TIMESTAMP) AS enqueued_time,
           partition_key, body,
           CASE WHEN body IS NULL THEN NULL ELSE decode(body, 'replace') END AS payload
    FROM messages
), valid_json AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS json_text
    FROM decoded
), objects AS (
    SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS object_text
    FROM valid_json
), fields AS (
    SELECT *,
           json_type(object_text, '$.timestamp') AS ts_type,
           json_extract_string(object_text, '$.timestamp') AS ts_text,
           json_type(object_text, '$.deviceId') AS device_type,
           json_extract_string(object_text, '$.deviceId') AS device_text,
           json_type(object_text, '$.temperature') AS temp_type,
           json_extract_string(object_text, '$.temperature') AS temp_text
    FROM objects
), parsed AS (
    SELECT sequence_number, partition_id, enqueued_time, partition_key, body, payload,
           CASE WHEN ts_type = 'VARCHAR'
                 AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ts_text AS TIMESTAMP) END AS ts,
           CASE WHEN device_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(device_text AS INTEGER) END AS device_id,
           CASE WHEN temp_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(temp_text AS DOUBLE)
                WHEN temp_type = 'VARCHAR' AND temp_text IN ('NaN', 'Infinity', '-Infinity')
                THEN CAST(temp_text AS DOUBLE) END AS temperature
    FROM fields
), bronze AS (
    SELECT * FROM parsed WHERE temperature IS NOT NULL
), quarantine AS (
    SELECT * FROM parsed WHERE temperature IS NULL
), sensors AS (
    SELECT d.deviceId, d.l_id, t.Sensor_Type, t.Manufacturer,
           t.mu - 2.3263478740408408 * t.sigma AS min_accept_temp,
           t.mu + 2.3263478740408408 * t.sigma AS max_accept_temp
    FROM devices d JOIN sensor_types t ON d.s_st_id = t.st_id
), silver AS (
    SELECT s.l_id, b.device_id AS deviceId, b.ts, b.temperature, s.Sensor_Type, s.Manufacturer,
           s.min_accept_temp, s.max_accept_temp, l.Name, l.City, l.latitude, l.longitude,
           b.temperature > s.max_accept_temp AS high,
           b.temperature < s.min_accept_temp AS low,
           coalesce(b.temperature > s.max_accept_temp, false)
             OR coalesce(b.temperature < s.min_accept_temp, false) AS alarm
    FROM bronze b
    JOIN sensors s ON b.device_id = s.deviceId
    JOIN locations l ON s.l_id = l.l_id
)
