-- uses: recorded_windows, latest_database, last_event_time
WITH final_stops AS (
    SELECT * FROM recorded_windows
    QUALIFY row_number() OVER (
        PARTITION BY test_id, channel_id ORDER BY stop_tick DESC, window_no
    ) = 1
), moved AS (
    SELECT test_id, channel_id, window_no, last_event
    FROM final_stops
    JOIN latest_database USING (test_id, channel_id)
    JOIN last_event_time USING (db, test_id)
    WHERE stop_tick > 0 AND last_event > stop_tick
)
SELECT test_id, channel_id, window_no, start_tick, coalesce(last_event, stop_tick) AS stop_tick,
    last_event IS NOT NULL AS extended, databases
FROM recorded_windows LEFT JOIN moved USING (test_id, channel_id, window_no)
