SELECT db, channel_id, data_type, date_time,
    if(isnan(data_value), NULL, data_value) AS data_value, src_seq
FROM readings
QUALIFY row_number() OVER (PARTITION BY db, channel_id, data_type, date_time ORDER BY src_seq) = 1
