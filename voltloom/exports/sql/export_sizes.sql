-- uses: record_length, channel_metadata
SELECT export_name, frame_rows, count(row_index) AS metadata_rows, r.record_length
FROM record_length r LEFT JOIN channel_metadata USING (export_name)
GROUP BY ALL
