SELECT DISTINCT test_name FROM tests
