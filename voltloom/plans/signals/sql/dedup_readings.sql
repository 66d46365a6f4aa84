-- uses: readings_scan
SELECT * EXCLUDE (src_seq) FROM readings_scan
QUALIFY row_number() OVER (
    PARTITION BY test_id, channel_id, window_no, db_pos, data_type, date_time ORDER BY src_seq
) = 1
