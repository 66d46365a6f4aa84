-- uses: shelf_asof_join
SELECT test_id, channel_id, window_no, db_pos, date_time, Temperature,
    (Shelf_Temp + Shelf_Temp2) / 2 AS ambient
FROM shelf_asof_join
WHERE Temperature BETWEEN -50 AND 200
    AND Shelf_Temp BETWEEN -50 AND 200
    AND Shelf_Temp2 BETWEEN -50 AND 200
