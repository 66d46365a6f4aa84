-- The known `data_type` codes of readings.
SELECT * FROM (
    VALUES (21, 'Voltage'), (22, 'Current'), (23, 'Charge_Capacity'), (24, 'Discharge_Capacity'),
        (25, 'Charge_Energy'), (26, 'Discharge_Energy'), (27, 'dV/dt'), (30, 'Internal_Resistance')
) AS codes (data_type, signal)
