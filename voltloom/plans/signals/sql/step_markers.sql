-- uses: step_events_scan
SELECT * FROM (
    SELECT test_id, channel_id, window_no, db_pos, min(date_time) AS date_time,
        Step_Index, Cycle_Index
    FROM step_events_scan
    GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY test_id, channel_id, window_no, db_pos, date_time
    ORDER BY Cycle_Index DESC, Step_Index DESC
) = 1
