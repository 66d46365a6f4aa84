-- uses: capacity_fade, cell_details
SELECT test_id, channel_id, schedule_name, count(*) AS n_cycles, max(Cycle_Index) AS last_cycle,
    arg_max(retention, Cycle_Index) AS last_retention,
    min(Cycle_Index) FILTER (best_ahead < 0.8) AS life
FROM (
    SELECT *, max(retention) OVER (
        PARTITION BY test_id, channel_id ORDER BY Cycle_Index DESC
    ) AS best_ahead
    FROM capacity_fade
) JOIN cell_details USING (test_id, channel_id)
GROUP BY ALL
