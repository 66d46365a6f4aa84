-- uses: stall_detection
SELECT converted_test_ch, max(lasttime) AS lasttime, max(record_length) AS record_length
FROM ledger
WHERE converted_test_ch NOT IN (SELECT export_name FROM stall_detection)
GROUP BY converted_test_ch
UNION ALL
SELECT export_name, lasttime, record_length FROM stall_detection
