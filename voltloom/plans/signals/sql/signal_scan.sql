-- uses: readings_scan
SELECT test_id, channel_id, window_no, db_pos, date_time, data_value AS "Unknown"
FROM readings_scan
WHERE data_type = 30
