-- uses: export_decision, pending_frame, as_of
SELECT export_name, exported, if(exported, n_rows, 0) AS frame_rows,
    if(exported AND record_length = prior_length, now_tick, last_time) AS lasttime, record_length
FROM (
    SELECT export_name, last_time, prior_length,
        NOT (0 < last_time AND last_time <= prior_time) AS exported,
        count(Data_Point) AS n_rows, count(Cycle_Index) AS record_length
    FROM export_decision LEFT JOIN pending_frame USING (test_id, channel_id)
    GROUP BY ALL
), as_of
