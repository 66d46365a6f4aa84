-- uses: capacity_fade
WITH ends AS (
    SELECT test_id, channel_id, min(Cycle_Index) AS x0, arg_min(retention, Cycle_Index) AS y0,
        max(Cycle_Index) AS x1, arg_max(retention, Cycle_Index) AS y1
    FROM capacity_fade
    GROUP BY ALL
    HAVING count(*) >= 5
), highest AS (
    SELECT *, retention - (y0 + (y1 - y0) * (Cycle_Index - x0) / (x1 - x0)) AS height
    FROM capacity_fade JOIN ends USING (test_id, channel_id)
    WHERE x0 < Cycle_Index AND Cycle_Index < x1
    QUALIFY height >= max(height) OVER (PARTITION BY test_id, channel_id) - 1e-12
)
SELECT test_id, channel_id, Cycle_Index AS knee_cycle, retention AS knee_retention,
    (retention - y0) / (Cycle_Index - x0) AS slope_before,
    (y1 - retention) / (x1 - Cycle_Index) AS slope_after, height > 0.01 AS has_knee
FROM highest
QUALIFY row_number() OVER (PARTITION BY test_id, channel_id ORDER BY Cycle_Index) = 1
