SELECT db, auxch_id, data_type, date_time, if(isnan(data_value), NULL, data_value) AS data_value
FROM aux_readings
QUALIFY row_number() OVER (PARTITION BY db, auxch_id, data_type, date_time ORDER BY src_seq) = 1
