SELECT sequence_number, partition_id, enqueued_time, partition_key, body
FROM (
    SELECT *, row_number() OVER (PARTITION BY partition_id, sequence_number) AS copy
    FROM parsed
) m
WHERE copy = 1
