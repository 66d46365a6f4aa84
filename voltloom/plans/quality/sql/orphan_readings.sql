-- uses: segments
SELECT db, channel_id,
    DATE '1970-01-01' + CAST(
        date_time // 864000000000 - CAST(date_time % 864000000000 < 0 AS INTEGER) AS INTEGER
    ) AS day,
    count(*) AS n_rows, count(*) FILTER (orphaned) AS n_orphans,
    min(date_time) FILTER (orphaned) AS first_tick, max(date_time) FILTER (orphaned) AS last_tick
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM segments s
        WHERE s.db = r.db AND s.channel_id = r.channel_id
            AND start_tick < date_time AND date_time < end_tick
    ) AS orphaned
    FROM readings r
)
GROUP BY ALL
HAVING n_orphans > 0
