-- uses: aux_temperature
-- What the standard layout takes from the auxiliary sensors.
SELECT *, CAST(NULL AS DOUBLE) AS Aux_Voltage, CAST(NULL AS DOUBLE) AS Shelf_Temp,
    CAST(NULL AS DOUBLE) AS Shelf_Temp2
FROM aux_temperature
