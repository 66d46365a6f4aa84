-- uses: record_length
-- swaps: as_of = second_pass_time
SELECT * FROM record_length
