-- uses: chosen_units
SELECT test_id, channel_id,
    CAST(row_number() OVER (
        PARTITION BY test_id, channel_id
        ORDER BY first_start_datetime, last_end_datetime, databases NULLS FIRST
    ) AS INTEGER) AS window_no,
    first_start_datetime * 10000000 AS start_tick,
    last_end_datetime * 10000000 AS stop_tick,
    databases
FROM run_windows JOIN chosen_units USING (test_id, channel_id)
