WITH ids AS (
    SELECT partition_id, sequence_number, count(*) AS copies, any_value(body) AS body, any_value(ts) AS ts
    FROM parsed GROUP BY partition_id, sequence_number
)
SELECT partition_id,
       sum(copies)::BIGINT AS rows,
       count(*) AS distinct_messages,
       (sum(copies) - count(*))::BIGINT AS redelivered,
       count(DISTINCT body) FILTER (WHERE body IS NOT NULL AND ts IS NOT NULL) AS distinct_bodies,
       count(*) FILTER (WHERE body IS NOT NULL AND ts IS NOT NULL)
         - count(DISTINCT body) FILTER (WHERE body IS NOT NULL AND ts IS NOT NULL) AS resent
FROM ids GROUP BY partition_id
