-- uses: resolved_windows, work_list, readings_scan
SELECT * EXCLUDE (idle), idle / 1e7 AS idle_seconds, idle > 12096000000000 AS abandoned
FROM (
    SELECT test_id, channel_id, window_no, export_name, max(date_time) AS last_reading,
        end_tick - coalesce(max(date_time), start_tick) AS idle
    FROM resolved_windows
    JOIN work_list USING (test_id, channel_id)
    LEFT JOIN readings_scan USING (test_id, channel_id, window_no)
    WHERE stop_tick = 0
    GROUP BY test_id, channel_id, window_no, export_name, start_tick, end_tick
)
