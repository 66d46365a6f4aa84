-- uses: pivot_signals
-- swaps: seeded_samples = dedup_readings
SELECT * FROM pivot_signals
