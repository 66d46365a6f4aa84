-- uses: carried_rows
SELECT * EXCLUDE (Aux_Voltage, Shelf_Temp, Shelf_Temp2, marker_tick) FROM carried_rows
