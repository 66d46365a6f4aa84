-- uses: probe_scan
SELECT test_id, channel_id, window_no, db_pos, date_time,
    first(data_value ORDER BY src_seq) FILTER (data_type = 1) AS Temperature,
    first(data_value ORDER BY src_seq) FILTER (data_type = 0) AS Aux_Voltage,
    CAST(NULL AS DOUBLE) AS Shelf_Temp, CAST(NULL AS DOUBLE) AS Shelf_Temp2
FROM probe_scan
WHERE data_type IN (0, 1)
GROUP BY ALL
