-- uses: stacked_segments
SELECT * EXCLUDE (window_no, db_pos) FROM stacked_segments
