WITH fitted AS (
    SELECT d.s_st_id AS st_id, avg(b.temperature) AS mu_hat,
           CASE WHEN count(*) >= 2 THEN stddev_samp(b.temperature) END AS sigma_hat
    FROM bronze b JOIN devices d ON b.device_id = d.deviceId
    WHERE NOT isnan(b.temperature)
    GROUP BY 1
)
SELECT t.st_id,
       t.mu - 2.3263478740408408 * t.sigma AS configured_min,
       t.mu + 2.3263478740408408 * t.sigma AS configured_max,
       f.mu_hat - 2.3263478740408408 * f.sigma_hat AS fitted_min,
       f.mu_hat + 2.3263478740408408 * f.sigma_hat AS fitted_max,
       (f.mu_hat - 2.3263478740408408 * f.sigma_hat) - (t.mu - 2.3263478740408408 * t.sigma) AS min_shift,
       (f.mu_hat + 2.3263478740408408 * f.sigma_hat) - (t.mu + 2.3263478740408408 * t.sigma) AS max_shift
FROM sensor_types t JOIN fitted f ON f.st_id = t.st_id
