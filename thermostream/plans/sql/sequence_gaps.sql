SELECT partition_id, prev AS after_sequence, sequence_number AS next_sequence,
       sequence_number - prev - 1 AS missing
FROM (
    SELECT partition_id, sequence_number,
           lag(sequence_number) OVER (PARTITION BY partition_id ORDER BY sequence_number) AS prev
    FROM (SELECT DISTINCT partition_id, sequence_number FROM messages) s
) g
WHERE sequence_number > prev + 1
