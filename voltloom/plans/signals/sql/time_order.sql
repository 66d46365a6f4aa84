-- uses: readings_scan
SELECT test_id, channel_id, window_no, db_pos,
    row_number() OVER (
        PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time
    ) AS tick_no,
    date_time, count(*) AS n_readings
FROM readings_scan
GROUP BY test_id, channel_id, window_no, db_pos, date_time
