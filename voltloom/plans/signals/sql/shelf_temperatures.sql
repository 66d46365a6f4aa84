-- uses: segments, shelf_sensor_ids, first_aux_readings
SELECT test_id, channel_id, window_no, db_pos, sensor_no, date_time, auxch_id,
    data_value AS shelf_temperature
FROM (
    SELECT s.*, unnest([1, 2]) AS sensor_no, unnest([shelf_sensor, shelf_sensor2]) AS auxch_id
    FROM segments s JOIN shelf_sensor_ids USING (test_id, channel_id)
) JOIN first_aux_readings USING (db, auxch_id)
WHERE data_type = 1 AND start_tick < date_time AND date_time < end_tick
