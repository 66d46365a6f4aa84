-- uses: frame_rows
SELECT test_id, channel_id, Cycle_Index,
    CASE
        WHEN "Current" > 0 THEN 'charge'
        WHEN "Current" < 0 THEN 'discharge'
        WHEN "Current" = 0 THEN 'rest'
        ELSE 'unknown'
    END AS phase,
    count(*) AS n_rows, sum(held) AS seconds,
    sum("Current" * held) / nullif(sum(held) FILTER ("Current" IS NOT NULL), 0) AS mean_current,
    sum(Voltage * held) / nullif(sum(held) FILTER (Voltage IS NOT NULL), 0) AS mean_voltage,
    sum(Temperature * held) / nullif(sum(held) FILTER (Temperature IS NOT NULL), 0)
        AS mean_temperature
FROM (
    SELECT *, coalesce(lead(date_time) OVER (
        PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time
    ) - date_time, 0) / 1e7 AS held
    FROM frame_rows
)
GROUP BY ALL
