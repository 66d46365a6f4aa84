-- uses: cycle_summary
WITH measured AS (
    SELECT test_id, channel_id, Cycle_Index AS x, Discharge_IR AS y
    FROM cycle_summary
    WHERE Cycle_Index IS NOT NULL AND Discharge_IR > 0
)
SELECT test_id, channel_id, count(DISTINCT a.x) + 1 AS n_cycles,
    arg_min(a.y, a.x) AS first_ohm, arg_max(b.y, b.x) AS last_ohm,
    median((b.y - a.y) / (b.x - a.x)) AS ohm_per_cycle
FROM measured a JOIN measured b USING (test_id, channel_id)
WHERE a.x < b.x
GROUP BY ALL
HAVING n_cycles >= 3
