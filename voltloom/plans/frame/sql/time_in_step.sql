-- uses: filled_rows
SELECT test_id, channel_id, window_no, db_pos, date_time, Step_Index, Cycle_Index, Step_Time
FROM filled_rows
