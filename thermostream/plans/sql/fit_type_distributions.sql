SELECT st_id, n, mu_hat, sigma_hat,
       mu_hat - 2.3263478740408408 * sigma_hat AS min_accept_temp,
       mu_hat + 2.3263478740408408 * sigma_hat AS max_accept_temp
FROM (
    SELECT d.s_st_id AS st_id, count(*) AS n, avg(b.temperature) AS mu_hat,
           CASE WHEN count(*) >= 2 THEN stddev_samp(b.temperature) END AS sigma_hat
    FROM bronze b JOIN devices d ON b.device_id = d.deviceId
    WHERE NOT isnan(b.temperature)
    GROUP BY 1
) f
