-- uses: aux_temperature, shelf_temperatures
SELECT c.*, a.shelf_temperature AS Shelf_Temp, b.shelf_temperature AS Shelf_Temp2
FROM aux_temperature c
JOIN shelf_temperatures a USING (test_id, channel_id, window_no, db_pos, date_time)
JOIN shelf_temperatures b USING (test_id, channel_id, window_no, db_pos, date_time)
WHERE a.sensor_no = 1 AND b.sensor_no = 2
