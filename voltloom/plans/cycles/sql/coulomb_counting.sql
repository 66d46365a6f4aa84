-- uses: consecutive_rows, cycle_summary
SELECT * EXCLUDE (Charge_Capacity, Discharge_Capacity),
    if(Charge_Capacity > 0, counted_charge_ah / Charge_Capacity, NULL) AS charge_ratio,
    if(Discharge_Capacity > 0, counted_discharge_ah / Discharge_Capacity, NULL) AS discharge_ratio
FROM (
    SELECT test_id, channel_id, Cycle_Index, Charge_Capacity, Discharge_Capacity,
        coalesce(sum(hours * (greatest(i1, 0) + greatest(i2, 0)) / 2), 0) AS counted_charge_ah,
        coalesce(sum(hours * (greatest(-i1, 0) + greatest(-i2, 0)) / 2), 0) AS counted_discharge_ah
    FROM cycle_summary
    LEFT JOIN (SELECT * FROM consecutive_rows WHERE i1 IS NOT NULL AND i2 IS NOT NULL)
        USING (test_id, channel_id, Cycle_Index)
    WHERE Cycle_Index IS NOT NULL
    GROUP BY ALL
)
