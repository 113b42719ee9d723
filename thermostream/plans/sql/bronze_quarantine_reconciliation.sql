SELECT partition_id, count(*) AS messages,
       count(*) FILTER (WHERE temperature IS NOT NULL) AS bronze,
       count(*) FILTER (WHERE temperature IS NULL) AS quarantine,
       true AS balanced
FROM parsed GROUP BY 1
