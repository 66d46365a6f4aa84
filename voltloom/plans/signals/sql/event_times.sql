SELECT db, test_id, channel_id, date_time, new_step_id, new_cycle_id,
    date_time / 1e7 AS epoch_seconds,
    DATE '1970-01-01' + CAST(
        date_time // 864000000000 - CAST(date_time % 864000000000 < 0 AS INTEGER) AS INTEGER
    ) AS day
FROM step_events
