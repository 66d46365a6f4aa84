SELECT db, test_id, max(date_time) AS last_event FROM step_events GROUP BY ALL
