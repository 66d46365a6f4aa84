-- uses: frame_rows
SELECT test_id, channel_id, Data_Point, bucket, "DateTime", Voltage
FROM (
    SELECT *,
        CAST(50 * (date_time - min(date_time) OVER unit)
            // (max(date_time) OVER unit - min(date_time) OVER unit + 1) AS INTEGER) AS bucket
    FROM frame_rows
    WHERE Voltage IS NOT NULL
    WINDOW unit AS (PARTITION BY test_id, channel_id)
)
WINDOW part AS (PARTITION BY test_id, channel_id, bucket)
QUALIFY row_number() OVER (part ORDER BY date_time, Data_Point) = 1
    OR row_number() OVER (part ORDER BY date_time DESC, Data_Point) = 1
    OR row_number() OVER (part ORDER BY Voltage, Data_Point) = 1
    OR row_number() OVER (part ORDER BY Voltage DESC, Data_Point) = 1
