-- uses: export_decision, record_length, second_pass_lengths, third_pass_lengths, as_of
WITH RECURSIVE lengths AS (
    SELECT 0 AS pass_no, * FROM record_length
    UNION ALL SELECT 1, * FROM second_pass_lengths
    UNION ALL SELECT 2, * FROM third_pass_lengths
), polled (pass_no, export_name, status, lasttime, n) AS (
    SELECT 0, export_name, status, prior_time, prior_length FROM export_decision
    UNION ALL
    SELECT pass_no + 1, export_name, decided,
        CASE
            WHEN decided = 'skipped' THEN lasttime
            WHEN n_now = n THEN now_tick + pass_no * 15000000000
            ELSE last_time
        END,
        if(decided = 'skipped', n, n_now)
    FROM (
        SELECT p.*, last_time, now_tick, r.record_length AS n_now,
            CASE
                WHEN pass_no = 0 AND p.status = 'new' THEN 'new'
                WHEN 0 < last_time AND last_time <= lasttime AND NOT running THEN 'skipped'
                ELSE 'updated'
            END AS decided
        FROM polled p
        JOIN export_decision USING (export_name)
        JOIN lengths r USING (pass_no, export_name), as_of
        WHERE pass_no < 3
    )
)
SELECT pass_no, export_name, status, lasttime, n AS record_length FROM polled WHERE pass_no > 0
