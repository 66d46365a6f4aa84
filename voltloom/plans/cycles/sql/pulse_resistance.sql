-- uses: operating_points
SELECT db, channel_id, date_time, lag(amperes) OVER in_time AS current_before,
    amperes AS current_after,
    (volts - lag(volts) OVER in_time) / (amperes - lag(amperes) OVER in_time) AS resistance_ohm
FROM operating_points
WINDOW in_time AS (PARTITION BY db, channel_id ORDER BY date_time)
QUALIFY date_time - lag(date_time) OVER in_time <= 20000000
    AND abs(current_after - current_before) >= 0.1
