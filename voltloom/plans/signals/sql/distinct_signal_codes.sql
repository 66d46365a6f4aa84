-- uses: readings_scan, signal_codes
SELECT test_id, channel_id, data_type, signal IS NOT NULL AS known,
    min(date_time) AS first_tick, max(date_time) AS last_tick
FROM readings_scan LEFT JOIN signal_codes USING (data_type)
GROUP BY ALL
