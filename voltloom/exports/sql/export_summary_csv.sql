-- uses: work_list, cycle_summary
SELECT export_name, s.* EXCLUDE (test_id, channel_id)
FROM work_list JOIN cycle_summary s USING (test_id, channel_id)
