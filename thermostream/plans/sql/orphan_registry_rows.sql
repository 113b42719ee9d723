SELECT deviceId,
       s_st_id NOT IN (SELECT st_id FROM sensor_types) AS missing_type,
       l_id NOT IN (SELECT l_id FROM locations) AS missing_site
FROM devices
WHERE s_st_id NOT IN (SELECT st_id FROM sensor_types) OR l_id NOT IN (SELECT l_id FROM locations)
