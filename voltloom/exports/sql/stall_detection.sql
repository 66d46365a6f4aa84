-- uses: export_decision, record_length, as_of
SELECT export_name, prior_length, r.record_length,
    coalesce(r.record_length = prior_length, false) AS stalled,
    if(r.record_length = prior_length, now_tick, last_time) AS lasttime
FROM export_decision JOIN record_length r USING (export_name), as_of
WHERE status <> 'skipped'
