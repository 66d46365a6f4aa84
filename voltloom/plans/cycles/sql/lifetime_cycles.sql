-- uses: frame_rows
WITH per_window AS (
    SELECT test_id, channel_id, window_no, Cycle_Index, min(Data_Point) AS first_point,
        count(*) AS n_rows, max(Discharge_Capacity) AS Discharge_Capacity, min(marker_tick) AS began
    FROM frame_rows
    WHERE Cycle_Index IS NOT NULL
    GROUP BY ALL
), advances AS (
    SELECT *, Cycle_Index - lag(Cycle_Index) OVER in_time AS advance
    FROM (SELECT DISTINCT test_id, channel_id, began, Cycle_Index FROM per_window)
    WINDOW in_time AS (PARTITION BY test_id, channel_id ORDER BY began, Cycle_Index)
), numbered AS (
    SELECT * EXCLUDE (advance),
        CAST(sum(if(advance < 0, 1, coalesce(advance, Cycle_Index))) OVER in_time AS BIGINT)
            AS lifetime_cycle
    FROM advances
    WINDOW in_time AS (PARTITION BY test_id, channel_id ORDER BY began, Cycle_Index)
)
SELECT * EXCLUDE (began)
FROM per_window JOIN numbered USING (test_id, channel_id, began, Cycle_Index)
