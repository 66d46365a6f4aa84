WITH lists AS (
    SELECT test_id, channel_id, array_pop_back(string_split(databases, ',')) AS pieces
    FROM run_windows
), pairs AS (
    SELECT test_id, channel_id FROM test_channels UNION SELECT test_id, channel_id FROM run_windows
)
SELECT 'no_channels' AS issue, test_id, CAST(NULL AS BIGINT) AS channel_id
    FROM tests ANTI JOIN test_channels USING (test_id)
UNION SELECT 'unknown_test', test_id, channel_id FROM pairs ANTI JOIN tests USING (test_id)
UNION SELECT 'repeated_channel', test_id, channel_id
    FROM test_channels GROUP BY test_id, channel_id HAVING count(*) > 1
UNION SELECT 'no_windows', test_id, channel_id
    FROM test_channels ANTI JOIN run_windows USING (test_id, channel_id)
UNION SELECT 'unlisted_channel', test_id, channel_id
    FROM run_windows ANTI JOIN test_channels USING (test_id, channel_id)
UNION SELECT 'repeated_window', test_id, channel_id
    FROM run_windows GROUP BY test_id, channel_id, first_start_datetime HAVING count(*) > 1
UNION SELECT 'stop_before_start', test_id, channel_id
    FROM run_windows WHERE last_end_datetime <> 0 AND last_end_datetime < first_start_datetime
UNION SELECT 'bad_list', test_id, channel_id
    FROM run_windows WHERE databases IS NULL OR NOT ends_with(databases, ',')
UNION SELECT 'unknown_db', test_id, channel_id
    FROM (SELECT *, unnest(pieces) AS db FROM lists) ANTI JOIN readings USING (db)
UNION SELECT 'repeated_db', test_id, channel_id
    FROM lists WHERE len(list_distinct(pieces)) < len(pieces)
