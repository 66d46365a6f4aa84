-- uses: capacity_fade, cycle_summary, discharge_curve_grid
WITH changes AS (
    SELECT test_id, channel_id, b.capacity_ah - a.capacity_ah AS delta
    FROM discharge_curve_grid a JOIN discharge_curve_grid b USING (test_id, channel_id, voltage_mv)
    WHERE a.Cycle_Index = 2 AND b.Cycle_Index = 5
)
SELECT test_id, channel_id, a.capacity_ah, b.capacity_ah / a.capacity_ah AS capacity_ratio,
    Discharge_IR AS resistance_ohm, Mean_Charge_Current AS charge_current,
    Mean_Discharge_Temperature AS temperature,
    count(delta) AS n_voltages, min(delta) AS delta_min, var_pop(delta) AS delta_variance
FROM capacity_fade a
JOIN cycle_summary s USING (test_id, channel_id)
JOIN capacity_fade b USING (test_id, channel_id)
LEFT JOIN changes USING (test_id, channel_id)
WHERE a.Cycle_Index = 2 AND s.Cycle_Index = 2 AND b.Cycle_Index = 5
GROUP BY ALL
