-- uses: full_frame
SELECT * EXCLUDE (Data_Point) FROM full_frame
