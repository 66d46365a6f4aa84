-- uses: first_readings
SELECT db, channel_id, date_time, data_value AS voltage
FROM first_readings
WHERE data_type = 21 AND date_time > 0 AND data_value IS NOT NULL
