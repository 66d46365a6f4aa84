SELECT *, run_no = n_runs AS is_latest
FROM (
    SELECT test_id, test_name, first_start_datetime,
        row_number() OVER (
            PARTITION BY test_name ORDER BY first_start_datetime NULLS FIRST, test_id
        ) AS run_no,
        count(*) OVER (PARTITION BY test_name) AS n_runs
    FROM tests
)
