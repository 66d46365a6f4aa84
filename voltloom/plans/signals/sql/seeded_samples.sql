-- uses: dedup_readings, zero_seeds
SELECT * FROM dedup_readings UNION ALL SELECT * FROM zero_seeds
