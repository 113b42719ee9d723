SELECT field, json_type, count(*) AS messages, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
FROM (
    SELECT enqueued_time, field,
           CASE json_type(json_extract(object_text, '$."' || field || '"'))
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM (
        SELECT enqueued_time, object_text, unnest(json_keys(object_text)) AS field
        FROM fields
        WHERE try(decode(body)) IS NOT NULL
    )
)
GROUP BY field, json_type
