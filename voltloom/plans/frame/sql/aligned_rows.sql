-- uses: step_markers, pivot_signals, auxiliary_columns, nonempty_segments
SELECT * FROM (
    SELECT * FROM step_markers
    FULL JOIN pivot_signals USING (test_id, channel_id, window_no, db_pos, date_time)
    FULL JOIN auxiliary_columns USING (test_id, channel_id, window_no, db_pos, date_time)
) SEMI JOIN nonempty_segments USING (test_id, channel_id, window_no, db_pos)
