-- uses: resolved_windows, ledger_lookup
SELECT w.*, prior_time
FROM resolved_windows w JOIN ledger_lookup USING (test_id, channel_id)
WHERE end_tick > prior_time
