-- uses: consecutive_rows
SELECT test_id, channel_id, Cycle_Index, CAST(mv AS INTEGER) AS voltage_mv,
    arg_min(q1 + (q2 - q1) * (v1 - mv / 1000) / (v1 - v2), Data_Point) AS capacity_ah
FROM consecutive_rows, generate_series(2000, 4200, 50) AS grid (mv)
WHERE i1 < 0 AND i2 < 0 AND q1 IS NOT NULL AND q2 IS NOT NULL
    AND v1 > mv / 1000 AND mv / 1000 >= v2
GROUP BY ALL
