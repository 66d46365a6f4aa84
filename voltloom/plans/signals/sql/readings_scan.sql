-- uses: segments
SELECT test_id, channel_id, window_no, db_pos, data_type, date_time,
    if(isnan(data_value), NULL, data_value) AS data_value, src_seq
FROM segments JOIN readings USING (db, channel_id)
WHERE start_tick < date_time AND date_time < end_tick
