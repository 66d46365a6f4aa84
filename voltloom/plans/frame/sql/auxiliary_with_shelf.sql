-- uses: shelf_exact_join
SELECT *, CAST(NULL AS DOUBLE) AS Aux_Voltage FROM shelf_exact_join
