-- uses: first_readings
SELECT db, channel_id, date_time, i.data_value AS amperes, v.data_value AS volts
FROM first_readings i JOIN first_readings v USING (db, channel_id, date_time)
WHERE i.data_type = 22 AND v.data_type = 21
    AND i.data_value IS NOT NULL AND v.data_value IS NOT NULL
