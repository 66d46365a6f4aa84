-- uses: signal_codes
SELECT db, channel_id, date_time, signal, if(isnan(data_value), NULL, data_value) AS data_value
FROM readings JOIN signal_codes USING (data_type)
