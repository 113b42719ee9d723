SELECT st_id, mu - 2.3263478740408408 * sigma AS min_accept_temp, mu + 2.3263478740408408 * sigma AS max_accept_temp
FROM sensor_types
