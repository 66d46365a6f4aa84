-- uses: all_units, latest_test_per_name
SELECT * FROM all_units
WHERE test_id IN (SELECT test_id FROM latest_test_per_name)
    AND test_name NOT IN (SELECT test_name FROM excluded_tests)
