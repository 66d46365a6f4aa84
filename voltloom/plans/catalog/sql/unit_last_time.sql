-- uses: extended_stops
SELECT test_id, channel_id, max(stop_tick) AS last_time, bool_or(stop_tick = 0) AS running
FROM extended_stops
GROUP BY ALL
