-- uses: recorded_windows, as_of
SELECT w.*, if(stop_tick = 0, now_tick, stop_tick) AS end_tick FROM recorded_windows w, as_of
