-- uses: seeded_samples, signal_codes
SELECT test_id, channel_id, window_no, db_pos, date_time,
    max(data_value) FILTER (data_type = 22) AS "Current",
    max(data_value) FILTER (data_type = 21) AS Voltage,
    max(data_value) FILTER (data_type = 23) AS Charge_Capacity,
    max(data_value) FILTER (data_type = 24) AS Discharge_Capacity,
    max(data_value) FILTER (data_type = 25) AS Charge_Energy,
    max(data_value) FILTER (data_type = 26) AS Discharge_Energy,
    max(data_value) FILTER (data_type = 27) AS dV_dt,
    max(data_value) FILTER (data_type = 30) AS Internal_Resistance
FROM seeded_samples SEMI JOIN signal_codes USING (data_type)
GROUP BY ALL
