-- uses: segments
SELECT s.test_id, channel_id, window_no, db_pos, date_time,
    new_step_id AS Step_Index, new_cycle_id AS Cycle_Index
FROM segments s JOIN step_events USING (db, channel_id)
WHERE start_tick < date_time AND date_time < end_tick
