SELECT 'iot_bronze' AS table_name, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'iot_quarantine', (SELECT count(*) FROM quarantine)
UNION ALL SELECT 'iot_silver', (SELECT count(*) FROM silver)
