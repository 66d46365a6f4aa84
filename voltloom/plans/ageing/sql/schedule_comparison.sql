-- uses: capacity_fade, cell_details
SELECT schedule_name, Cycle_Index, count(*) AS n_units, avg(retention) AS mean_retention,
    quantile_cont(retention, 0.1) AS p10, quantile_cont(retention, 0.5) AS p50,
    quantile_cont(retention, 0.9) AS p90
FROM capacity_fade JOIN cell_details USING (test_id, channel_id)
GROUP BY ALL
