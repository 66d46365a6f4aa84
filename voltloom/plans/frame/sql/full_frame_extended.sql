-- uses: placeholder_columns, frame_rows
-- swaps: auxiliary_columns = auxiliary_with_voltage
SELECT f.*, Aux_Voltage
FROM placeholder_columns f JOIN frame_rows USING (test_id, channel_id, Data_Point)
