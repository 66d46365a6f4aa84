-- uses: frame_rows
SELECT test_id, channel_id, min(Data_Point) AS first_point, Cycle_Index, Step_Index,
    count(*) AS n_rows,
    (last(date_time ORDER BY Data_Point) - first(date_time ORDER BY Data_Point)) / 1e7 AS seconds,
    first(Voltage ORDER BY Data_Point) AS start_voltage,
    last(Voltage ORDER BY Data_Point) AS end_voltage,
    avg("Current") AS mean_current, max(Temperature) AS max_temperature
FROM (
    SELECT *, Data_Point - row_number() OVER (
        PARTITION BY test_id, channel_id, window_no, Cycle_Index, Step_Index ORDER BY Data_Point
    ) AS island
    FROM frame_rows
)
GROUP BY test_id, channel_id, window_no, Cycle_Index, Step_Index, island
