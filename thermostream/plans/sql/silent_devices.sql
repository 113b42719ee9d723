SELECT deviceId, s_st_id, l_id FROM devices
WHERE deviceId NOT IN (SELECT device_id FROM bronze WHERE device_id IS NOT NULL)
