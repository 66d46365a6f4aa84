-- uses: work_list
SELECT export_name,
    row_number() OVER (
        PARTITION BY export_name
        ORDER BY first_start_datetime, last_end_datetime, databases NULLS FIRST,
            schedule_name NULLS FIRST, cell_barcode NULLS FIRST, nominal_capacity NULLS FIRST,
            remarks NULLS FIRST
    ) - 1 AS row_index,
    w.*
FROM run_windows w JOIN work_list USING (test_id, channel_id)
