-- uses: frame_rows
WITH charging AS (
    SELECT *, max(Voltage) OVER charge AS top_voltage, max(Charge_Capacity) OVER charge AS top_ah
    FROM frame_rows
    WHERE "Current" > 0 AND Cycle_Index IS NOT NULL
        AND Voltage IS NOT NULL AND Charge_Capacity IS NOT NULL
    WINDOW charge AS (PARTITION BY test_id, channel_id, window_no, Cycle_Index)
), moments AS (
    SELECT test_id, channel_id, window_no, Cycle_Index, top_voltage,
        arg_min(date_time, Data_Point) AS began, arg_max(date_time, Data_Point) AS ended,
        arg_min(date_time, Data_Point) FILTER (Voltage >= top_voltage - 0.005) AS turned,
        arg_min(date_time, Data_Point) FILTER (top_ah > 0 AND Charge_Capacity >= 0.8 * top_ah)
            AS reached
    FROM charging
    GROUP BY ALL
)
SELECT test_id, channel_id, window_no, Cycle_Index, top_voltage,
    (turned - began) / 1e7 AS cc_seconds, (ended - turned) / 1e7 AS cv_seconds,
    (reached - began) / 1e7 AS seconds_to_80
FROM moments
