-- uses: aux_temperature, shelf_temperatures
WITH usable AS (
    SELECT * REPLACE (date_time + 1 AS date_time), date_time AS measured_at
    FROM shelf_temperatures
    WHERE shelf_temperature IS NOT NULL
), with_first AS (
    SELECT c.*, shelf_temperature AS Shelf_Temp, measured_at AS shelf_tick
    FROM aux_temperature c
    ASOF JOIN (SELECT * FROM usable WHERE sensor_no = 1)
        USING (test_id, channel_id, window_no, db_pos, date_time)
)
SELECT c.*, shelf_temperature AS Shelf_Temp2, measured_at AS shelf_tick2
FROM with_first c
ASOF JOIN (SELECT * FROM usable WHERE sensor_no = 2)
    USING (test_id, channel_id, window_no, db_pos, date_time)
