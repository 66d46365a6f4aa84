-- uses: extended_stops, as_of
SELECT test_id, channel_id, window_no, start_tick, stop_tick,
    if(stop_tick = 0, now_tick, stop_tick) AS end_tick, extended, databases
FROM extended_stops, as_of
