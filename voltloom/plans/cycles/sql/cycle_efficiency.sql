-- uses: full_frame
SELECT *,
    if(charge_ah > 0, discharge_ah / charge_ah, NULL) AS coulombic_efficiency,
    if(charge_wh > 0, discharge_wh / charge_wh, NULL) AS energy_efficiency,
    sum(coalesce(discharge_ah, 0)) OVER so_far AS total_discharge_ah,
    sum(coalesce(discharge_wh, 0)) OVER so_far AS total_discharge_wh
FROM (
    SELECT test_id, channel_id, Cycle_Index,
        max(Charge_Capacity) AS charge_ah, max(Discharge_Capacity) AS discharge_ah,
        max(Charge_Energy) AS charge_wh, max(Discharge_Energy) AS discharge_wh
    FROM full_frame
    WHERE Cycle_Index IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY test_id, channel_id ORDER BY Cycle_Index)
