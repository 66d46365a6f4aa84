-- uses: as_of
WITH claims AS (
    SELECT * FROM (
        SELECT regexp_extract(databases, '^[^_,]*') AS cycler, channel_id,
            first_start_datetime AS begins,
            if(last_end_datetime = 0, now_seconds, last_end_datetime) AS ends
        FROM run_windows, as_of
    )
    WHERE cycler <> '' AND ends > begins
), edges AS (
    SELECT cycler, begins AS edge FROM claims
    UNION SELECT cycler, ends FROM claims
    UNION SELECT cycler, unnest(range(CAST(ceil(begins / 86400) AS BIGINT) * 86400, ends, 86400))
        FROM claims
), stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY cycler ORDER BY edge) - edge AS seconds FROM edges
), busy AS (
    SELECT *, count(*) OVER (PARTITION BY cycler, edge) AS in_use
    FROM (
        SELECT DISTINCT s.*, channel_id
        FROM stretches s JOIN claims c ON s.cycler = c.cycler AND begins <= edge AND edge < ends
    )
)
SELECT cycler, DATE '1970-01-01' + CAST(floor(edge / 86400) AS INTEGER) AS day,
    count(DISTINCT channel_id) AS channels_used, CAST(sum(seconds) AS BIGINT) AS busy_seconds,
    max(in_use) AS peak_channels
FROM busy
GROUP BY ALL
