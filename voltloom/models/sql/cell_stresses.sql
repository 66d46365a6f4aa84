-- uses: cycle_life, cycle_summary, cell_details
SELECT ln(life) AS log_life, median(Mean_Charge_Current) / nominal_capacity AS rate,
    1000 / (273.15 + median(Mean_Discharge_Temperature)) AS cold
FROM cycle_life
JOIN cycle_summary USING (test_id, channel_id)
JOIN cell_details USING (test_id, channel_id)
WHERE life > 0
GROUP BY test_id, channel_id, life, nominal_capacity
HAVING rate IS NOT NULL AND median(Mean_Discharge_Temperature) BETWEEN -50 AND 200
