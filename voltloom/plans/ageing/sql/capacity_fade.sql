-- uses: cycle_summary
SELECT test_id, channel_id, Cycle_Index, Discharge_Capacity AS capacity_ah,
    Discharge_Capacity / first_value(Discharge_Capacity) OVER in_order AS retention,
    (lag(Discharge_Capacity) OVER in_order - Discharge_Capacity)
        / (Cycle_Index - lag(Cycle_Index) OVER in_order) AS loss_per_cycle
FROM (
    SELECT * FROM cycle_summary
    QUALIFY Cycle_Index < max(Cycle_Index) OVER (PARTITION BY test_id, channel_id)
)
WHERE Discharge_Capacity > 0
WINDOW in_order AS (PARTITION BY test_id, channel_id ORDER BY Cycle_Index)
