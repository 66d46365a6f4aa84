-- uses: export_sizes, work_list, unit_last_time, as_of
SELECT export_name, frame_rows, metadata_rows,
    if(record_length = 0, now_tick, last_time) AS lasttime, record_length
FROM export_sizes
JOIN work_list USING (export_name)
LEFT JOIN unit_last_time USING (test_id, channel_id), as_of
