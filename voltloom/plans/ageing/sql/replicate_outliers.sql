-- uses: capacity_fade
SELECT test_id, channel_id, count(*) AS n_compared, count(*) FILTER (deviation > 0.05) AS n_off,
    min(Cycle_Index) FILTER (deviation > 0.05) AS first_off_cycle, max(deviation) AS max_deviation
FROM (
    SELECT *, abs(retention - median(retention) OVER replicates) AS deviation
    FROM capacity_fade
    WINDOW replicates AS (PARTITION BY test_id, Cycle_Index)
    QUALIFY count(*) OVER replicates >= 3
)
GROUP BY ALL
