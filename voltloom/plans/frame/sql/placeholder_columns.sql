-- uses: full_frame
SELECT * EXCLUDE (Temperature), 0 AS Is_FC_Data, 0 AS AC_Impedance, 0 AS ACI_Phase_Angle,
    Temperature
FROM full_frame
