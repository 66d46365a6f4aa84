-- uses: segments, readings_scan, probe_scan, step_events_scan
SELECT s.*, coalesce(r.n, 0) AS n_readings, coalesce(a.n, 0) AS n_aux, coalesce(e.n, 0) AS n_events
FROM segments s
LEFT JOIN (
    SELECT test_id, channel_id, window_no, db_pos, count(*) AS n FROM readings_scan GROUP BY ALL
) r USING (test_id, channel_id, window_no, db_pos)
LEFT JOIN (
    SELECT test_id, channel_id, window_no, db_pos, count(*) AS n FROM probe_scan GROUP BY ALL
) a USING (test_id, channel_id, window_no, db_pos)
LEFT JOIN (
    SELECT test_id, channel_id, window_no, db_pos, count(*) AS n FROM step_events_scan GROUP BY ALL
) e USING (test_id, channel_id, window_no, db_pos)
