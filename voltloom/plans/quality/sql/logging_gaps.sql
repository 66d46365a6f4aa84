-- uses: readings_scan, step_events_scan
WITH gaps AS (
    SELECT test_id, channel_id, window_no, db_pos,
        lag(date_time) OVER (
            PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time
        ) AS gap_start,
        date_time AS gap_end
    FROM readings_scan
    QUALIFY gap_end - gap_start > 72000000000
)
SELECT g.*, (gap_end - gap_start) / 1e7 AS seconds,
    count(DISTINCT date_time) FILTER (gap_start < date_time AND date_time < gap_end) AS n_events
FROM gaps g LEFT JOIN step_events_scan USING (test_id, channel_id, window_no, db_pos)
GROUP BY ALL
