-- uses: plausible_temperatures, step_markers
SELECT test_id, channel_id, Cycle_Index, count(*) AS n_samples, avg(ambient) AS mean_ambient,
    avg(Temperature - ambient) AS mean_rise, max(Temperature - ambient) AS max_rise
FROM plausible_temperatures
ASOF JOIN step_markers USING (test_id, channel_id, window_no, db_pos, date_time)
GROUP BY ALL
