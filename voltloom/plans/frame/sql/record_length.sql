-- uses: work_list, full_frame
SELECT test_id, channel_id, export_name, count(Data_Point) AS frame_rows,
    count(Cycle_Index) AS record_length
FROM work_list LEFT JOIN full_frame USING (test_id, channel_id)
GROUP BY ALL
