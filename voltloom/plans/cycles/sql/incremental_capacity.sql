-- uses: consecutive_rows
SELECT test_id, channel_id, Cycle_Index, CAST(floor((v1 + v2) * 10) AS BIGINT) * 50 AS bin_mv,
    count(*) AS n_pairs, sum(q2 - q1) AS discharged_ah, sum(q2 - q1) / 0.05 AS dq_dv
FROM consecutive_rows
WHERE i1 < 0 AND i2 < 0 AND v1 IS NOT NULL AND v2 IS NOT NULL AND q2 > q1
GROUP BY ALL
