-- uses: segments
SELECT DISTINCT db, channel_id, a.test_id, a.window_no,
    b.test_id AS other_test_id, b.window_no AS other_window_no,
    greatest(a.start_tick, b.start_tick) AS from_tick, least(a.end_tick, b.end_tick) AS to_tick
FROM segments a JOIN segments b USING (db, channel_id)
WHERE (a.test_id < b.test_id OR a.test_id = b.test_id AND a.window_no < b.window_no)
    AND greatest(a.start_tick, b.start_tick) < least(a.end_tick, b.end_tick)
