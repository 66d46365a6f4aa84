-- uses: work_list, full_frame
SELECT export_name, f.* EXCLUDE (test_id, channel_id)
FROM work_list JOIN full_frame f USING (test_id, channel_id)
