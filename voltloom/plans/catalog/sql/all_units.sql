SELECT DISTINCT test_id, channel_id, test_name,
    test_name || '_CH' || CAST(channel_id + 1 AS VARCHAR) AS export_name
FROM tests JOIN test_channels USING (test_id)
