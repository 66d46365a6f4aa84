-- uses: work_list
SELECT test_id, channel_id, export_name, coalesce(max(lasttime), -1) AS prior_time,
    if(count(lasttime) = 0, 0, max(record_length)) AS prior_length, count(lasttime) = 0 AS is_new
FROM work_list LEFT JOIN ledger ON converted_test_ch = export_name
GROUP BY ALL
