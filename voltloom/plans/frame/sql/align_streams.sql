-- uses: aligned_rows
SELECT * EXCLUDE (Aux_Voltage, Shelf_Temp, Shelf_Temp2) FROM aligned_rows
