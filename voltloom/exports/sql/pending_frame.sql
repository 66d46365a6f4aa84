-- uses: stacked_segments, pending_windows
SELECT * EXCLUDE (window_no, db_pos) REPLACE (
    row_number() OVER (PARTITION BY test_id, channel_id ORDER BY Data_Point) - 1 AS Data_Point
)
FROM stacked_segments SEMI JOIN pending_windows USING (test_id, channel_id, window_no)
