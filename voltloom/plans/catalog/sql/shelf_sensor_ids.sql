-- uses: chosen_units
SELECT *, shelf_sensor + 1 AS shelf_sensor2
FROM (
    SELECT test_id, channel_id,
        CAST(CASE
            WHEN channel_id <= 8 THEN 49
            WHEN channel_id <= 16 THEN 51
            WHEN channel_id <= 24 THEN 53
            WHEN channel_id <= 32 THEN 55
            WHEN channel_id <= 40 THEN 57
            ELSE 59
        END AS BIGINT) AS shelf_sensor
    FROM chosen_units
)
