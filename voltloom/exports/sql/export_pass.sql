-- uses: next_ledger, export_decision
SELECT l.*, coalesce(status, 'unrelated') AS status
FROM next_ledger l LEFT JOIN export_decision ON converted_test_ch = export_name
