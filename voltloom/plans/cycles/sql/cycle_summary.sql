-- uses: full_frame
SELECT test_id, channel_id, Cycle_Index,
    max(Test_Time) AS Test_Time,
    max("DateTime") AS "DateTime",
    avg("Current") FILTER ("Current" > 0) AS Mean_Charge_Current,
    avg("Current") FILTER ("Current" < 0) AS Mean_Discharge_Current,
    max(Voltage) AS Max_Voltage,
    min(Voltage) AS Min_Voltage,
    max(Charge_Capacity) AS Charge_Capacity,
    max(Discharge_Capacity) AS Discharge_Capacity,
    avg(Internal_Resistance) FILTER ("Current" > 0) AS Charge_IR,
    avg(Internal_Resistance) FILTER ("Current" < 0) AS Discharge_IR,
    avg(Temperature) FILTER ("Current" > 0) AS Mean_Charge_Temperature,
    avg(Temperature) FILTER ("Current" < 0) AS Mean_Discharge_Temperature
FROM full_frame
GROUP BY test_id, channel_id, Cycle_Index
