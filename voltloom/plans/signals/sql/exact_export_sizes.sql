-- uses: work_list, readings_scan, probe_scan, signal_codes
WITH samples AS (
    SELECT * FROM readings_scan SEMI JOIN signal_codes USING (data_type)
    UNION ALL SELECT * FROM probe_scan WHERE data_type = 1
)
SELECT test_id, channel_id, export_name, count(date_time) AS n_samples,
    count(DISTINCT (window_no, db_pos, date_time)) FILTER (date_time IS NOT NULL) AS n_ticks
FROM work_list LEFT JOIN samples USING (test_id, channel_id)
GROUP BY ALL
