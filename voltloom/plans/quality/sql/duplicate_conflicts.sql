WITH sent AS (
    SELECT 'readings' AS source_table, db, channel_id, data_type, date_time, src_seq,
        if(isnan(data_value), NULL, data_value) AS reading
    FROM readings
    UNION
    SELECT 'aux_readings', db, auxch_id, data_type, date_time, src_seq,
        if(isnan(data_value), NULL, data_value)
    FROM aux_readings
)
SELECT source_table, db, channel_id, data_type, date_time, count(*) AS n_versions,
    first(reading ORDER BY src_seq) AS kept_value,
    min(reading) AS min_value, max(reading) AS max_value
FROM sent
GROUP BY ALL
HAVING count(DISTINCT reading) + CAST(count(reading) < count(*) AS INTEGER) > 1
