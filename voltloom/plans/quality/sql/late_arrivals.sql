SELECT db, channel_id, count(*) AS n_rows, count(*) FILTER (behind > 0) AS n_late,
    avg(behind) FILTER (behind > 0) AS mean_late_seconds,
    max(behind) FILTER (behind > 0) AS max_late_seconds
FROM (
    SELECT *,
        (max(date_time) OVER (PARTITION BY db, channel_id ORDER BY src_seq) - date_time) / 1e7
            AS behind
    FROM (SELECT DISTINCT db, channel_id, src_seq, date_time FROM readings WHERE date_time > 0)
)
GROUP BY ALL
