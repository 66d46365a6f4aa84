-- uses: frame_rows
SELECT test_id, channel_id, window_no, db_pos, Data_Point, Test_Time, "DateTime", Step_Time,
    Step_Index, Cycle_Index, "Current", Voltage, Charge_Capacity, Discharge_Capacity,
    Charge_Energy, Discharge_Energy, dV_dt, Internal_Resistance, Temperature
FROM frame_rows
