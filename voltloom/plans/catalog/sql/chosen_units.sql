-- uses: work_list
-- The units whose windows are resolved.
SELECT * FROM work_list
