-- uses: ledger_lookup, unit_last_time
SELECT * EXCLUDE (is_new),
    CASE
        WHEN is_new THEN 'new'
        WHEN 0 < last_time AND last_time <= prior_time AND NOT running THEN 'skipped'
        ELSE 'updated'
    END AS status
FROM (
    SELECT l.*, coalesce(last_time, 0) AS last_time, coalesce(running, false) AS running
    FROM ledger_lookup l LEFT JOIN unit_last_time USING (test_id, channel_id)
)
