-- uses: segments, readings_scan
SELECT s.*, count(*) AS n_readings, min(date_time) AS first_reading
FROM segments s JOIN readings_scan USING (test_id, channel_id, window_no, db_pos)
GROUP BY ALL
