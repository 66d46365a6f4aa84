-- uses: export_decision, record_length
WITH names AS (
    SELECT export_name FROM export_decision UNION SELECT converted_test_ch FROM ledger
), entered AS (
    SELECT export_name, count(lasttime) AS n_entries, max(record_length) AS ledger_length
    FROM names LEFT JOIN ledger ON converted_test_ch = export_name
    GROUP BY ALL
)
SELECT e.*, r.record_length AS frame_length,
    CASE
        WHEN status IS NULL THEN 'unrelated'
        WHEN n_entries = 0 THEN 'never_exported'
        WHEN ledger_length = r.record_length THEN 'same_length'
        WHEN status = 'skipped' THEN 'stale_and_skipped'
        ELSE 'due'
    END AS finding
FROM entered e
LEFT JOIN export_decision USING (export_name)
LEFT JOIN record_length r USING (export_name)
