-- uses: frame_rows
WITH breaches AS (
    SELECT *, 'over_voltage' AS kind, Voltage AS reading FROM frame_rows WHERE Voltage > 4.25
    UNION ALL SELECT *, 'under_voltage', Voltage FROM frame_rows WHERE Voltage < 2.4
    UNION ALL SELECT *, 'over_temperature', Temperature FROM frame_rows WHERE Temperature > 50
)
SELECT test_id, channel_id, kind, min(Data_Point) AS first_point,
    first(Cycle_Index ORDER BY Data_Point) AS Cycle_Index, count(*) AS n_rows,
    (max(date_time) - min(date_time)) / 1e7 AS seconds,
    if(kind = 'under_voltage', min(reading), max(reading)) AS worst
FROM (
    SELECT *, Data_Point - row_number() OVER (
        PARTITION BY test_id, channel_id, kind ORDER BY Data_Point
    ) AS island
    FROM breaches
)
GROUP BY test_id, channel_id, window_no, db_pos, kind, island
