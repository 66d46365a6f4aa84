-- uses: filled_rows
SELECT * EXCLUDE (
    Aux_Voltage, Shelf_Temp, Shelf_Temp2, marker_tick, Test_Time, "DateTime", Step_Time
)
FROM filled_rows
