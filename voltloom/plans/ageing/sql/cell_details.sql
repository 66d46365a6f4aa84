SELECT test_id, channel_id, min(schedule_name) AS schedule_name,
    max(nominal_capacity) FILTER (nominal_capacity > 0 AND NOT isnan(nominal_capacity))
        AS nominal_capacity
FROM run_windows
GROUP BY test_id, channel_id
