-- uses: carried_rows
SELECT *,
    (date_time - first_value(date_time) OVER (
        PARTITION BY test_id, channel_id, window_no ORDER BY db_pos, date_time
    )) / 1e7 AS Test_Time,
    date_time / 1e7 AS "DateTime",
    (date_time - marker_tick) / 1e7 AS Step_Time
FROM (
    SELECT test_id, channel_id, window_no, db_pos, date_time,
        last_value(
            COLUMNS(* EXCLUDE (test_id, channel_id, window_no, db_pos, date_time)) IGNORE NULLS
        ) OVER (PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time DESC)
    FROM carried_rows
)
