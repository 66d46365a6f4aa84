-- uses: nonempty_segments, readings_scan, signal_codes
SELECT * FROM (
    SELECT test_id, channel_id, window_no, db_pos, data_type, first_reading AS date_time,
        CAST(0 AS DOUBLE) AS data_value
    FROM nonempty_segments, signal_codes
    WHERE signal <> 'Current'
) ANTI JOIN readings_scan USING (test_id, channel_id, window_no, db_pos, data_type)
