-- uses: recorded_windows
SELECT test_id, channel_id, string_split(databases, ',')[-2] AS db
FROM recorded_windows
WHERE window_no = 1
