-- uses: record_length
-- swaps: as_of = third_pass_time
SELECT * FROM record_length
