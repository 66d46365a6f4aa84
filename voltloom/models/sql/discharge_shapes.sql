-- uses: incremental_capacity
SELECT test_id, channel_id, Cycle_Index,
    max(bin_mv) FILTER (delivered >= 0.1) / 1000 AS v10,
    max(bin_mv) FILTER (delivered >= 0.3) / 1000 AS v30,
    max(bin_mv) FILTER (delivered >= 0.5) / 1000 AS v50,
    max(bin_mv) FILTER (delivered >= 0.7) / 1000 AS v70,
    max(bin_mv) FILTER (delivered >= 0.9) / 1000 AS v90
FROM (
    SELECT *,
        sum(discharged_ah) OVER (discharge ORDER BY bin_mv DESC)
            / sum(discharged_ah) OVER discharge AS delivered
    FROM incremental_capacity
    WINDOW discharge AS (PARTITION BY test_id, channel_id, Cycle_Index)
)
GROUP BY ALL
