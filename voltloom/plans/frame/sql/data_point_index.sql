-- uses: frame_rows
SELECT test_id, channel_id, window_no, db_pos, date_time, Data_Point FROM frame_rows
