-- uses: full_frame, frame_rows
-- swaps: auxiliary_columns = auxiliary_with_shelf
SELECT f.*, Shelf_Temp, Shelf_Temp2
FROM full_frame f JOIN frame_rows USING (test_id, channel_id, Data_Point)
