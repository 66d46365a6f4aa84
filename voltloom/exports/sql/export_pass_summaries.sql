-- uses: export_pass, work_list, cycle_summary, frame_rows
-- swaps: auxiliary_columns = auxiliary_with_voltage
SELECT export_name, s.* EXCLUDE (test_id, channel_id), n_rows, max_aux_voltage, lasttime,
    record_length
FROM cycle_summary s
JOIN work_list USING (test_id, channel_id)
JOIN export_pass ON converted_test_ch = export_name AND status <> 'skipped'
JOIN (
    SELECT test_id, channel_id, Cycle_Index, count(*) AS n_rows, max(Aux_Voltage) AS max_aux_voltage
    FROM frame_rows
    GROUP BY ALL
) r ON r.test_id = s.test_id AND r.channel_id = s.channel_id
    AND r.Cycle_Index IS NOT DISTINCT FROM s.Cycle_Index
