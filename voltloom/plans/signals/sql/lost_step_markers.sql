-- uses: step_events_scan, step_markers
WITH distinct_events AS (
    SELECT DISTINCT *, min(date_time) OVER (
        PARTITION BY test_id, channel_id, window_no, db_pos, Step_Index, Cycle_Index
    ) AS first_entry
    FROM step_events_scan
)
SELECT test_id, channel_id, window_no, db_pos, e.date_time,
    e.Step_Index AS new_step_id, e.Cycle_Index AS new_cycle_id,
    m.Step_Index AS shown_step, m.Cycle_Index AS shown_cycle,
    if(e.date_time = first_entry, 'same_tick', 'entered_again') AS reason
FROM distinct_events e
ASOF JOIN step_markers m USING (test_id, channel_id, window_no, db_pos, date_time)
WHERE e.Step_Index <> m.Step_Index OR e.Cycle_Index <> m.Cycle_Index
