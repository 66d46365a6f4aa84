SELECT test_name FROM tests
EXCEPT
SELECT test_name FROM excluded_tests
