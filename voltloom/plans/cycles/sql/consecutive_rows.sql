-- uses: frame_rows
-- Each two consecutive rows of one segment that lie in the same cycle.
SELECT test_id, channel_id, Cycle_Index, a.Data_Point,
    (b.date_time - a.date_time) / 3.6e10 AS hours,
    a."Current" AS i1, b."Current" AS i2, a.Voltage AS v1, b.Voltage AS v2,
    a.Discharge_Capacity AS q1, b.Discharge_Capacity AS q2
FROM frame_rows a JOIN frame_rows b USING (test_id, channel_id, window_no, db_pos, Cycle_Index)
WHERE b.Data_Point = a.Data_Point + 1
