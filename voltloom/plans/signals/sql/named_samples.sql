-- uses: dedup_readings, signal_codes
SELECT test_id, channel_id, window_no, db_pos, signal, date_time, data_value,
    row_number() OVER (
        PARTITION BY test_id, channel_id, window_no, db_pos, signal ORDER BY date_time
    ) AS sample_no
FROM dedup_readings JOIN signal_codes USING (data_type)
