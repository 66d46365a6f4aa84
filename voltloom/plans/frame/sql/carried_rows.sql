-- uses: aligned_rows
SELECT test_id, channel_id, window_no, db_pos, date_time,
    last_value(
        COLUMNS(* EXCLUDE (test_id, channel_id, window_no, db_pos, date_time)) IGNORE NULLS
    ) OVER (PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time)
FROM (SELECT *, if(Step_Index IS NULL, NULL, date_time) AS marker_tick FROM aligned_rows)
