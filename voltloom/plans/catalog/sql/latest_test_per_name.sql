-- uses: runs_by_name
SELECT test_name, first_start_datetime, test_id FROM runs_by_name WHERE is_latest
