-- uses: all_units
SELECT test_id, channel_id FROM all_units
