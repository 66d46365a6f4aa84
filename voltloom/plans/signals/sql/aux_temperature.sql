-- uses: probe_scan
SELECT test_id, channel_id, window_no, db_pos, date_time,
    first(data_value ORDER BY src_seq) AS Temperature
FROM probe_scan
WHERE data_type = 1
GROUP BY ALL
