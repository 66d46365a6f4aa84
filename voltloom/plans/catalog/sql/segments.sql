-- uses: resolved_windows
SELECT test_id, channel_id, window_no, CAST(place - 1 AS INTEGER) AS db_pos, pieces[place] AS db,
    start_tick, end_tick
FROM (
    SELECT *, unnest(range(1, len(pieces))) AS place
    FROM (SELECT *, string_split(databases, ',') AS pieces FROM resolved_windows)
)
