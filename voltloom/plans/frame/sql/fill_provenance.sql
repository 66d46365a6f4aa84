-- uses: frame_rows, align_streams, zero_seeds, signal_codes
WITH shown AS (
    SELECT test_id, channel_id, window_no, db_pos, date_time, signal, shown_value
    FROM frame_rows UNPIVOT INCLUDE NULLS (shown_value FOR signal IN (
        "Current", Voltage, Charge_Capacity, Discharge_Capacity, Charge_Energy, Discharge_Energy,
        dV_dt, Internal_Resistance, Temperature
    ))
), logged AS (
    SELECT test_id, channel_id, window_no, db_pos, date_time, signal, logged_value
    FROM align_streams UNPIVOT (logged_value FOR signal IN (
        "Current", Voltage, Charge_Capacity, Discharge_Capacity, Charge_Energy, Discharge_Energy,
        dV_dt, Internal_Resistance, Temperature
    ))
), firsts AS (
    SELECT test_id, channel_id, window_no, db_pos, signal, min(date_time) AS first_tick
    FROM logged
    GROUP BY ALL
), seeds AS (
    SELECT test_id, channel_id, window_no, db_pos, replace(signal, '/', '_') AS signal,
        true AS seeded
    FROM zero_seeds JOIN signal_codes USING (data_type)
), classed AS (
    SELECT test_id, channel_id, signal,
        CASE
            WHEN shown_value IS NULL THEN 'null'
            WHEN seeded THEN 'zeroed'
            WHEN logged_value IS NOT NULL THEN 'measured'
            WHEN first_tick < date_time THEN 'forward'
            ELSE 'backward'
        END AS origin
    FROM shown
    LEFT JOIN logged USING (test_id, channel_id, window_no, db_pos, signal, date_time)
    LEFT JOIN firsts USING (test_id, channel_id, window_no, db_pos, signal)
    LEFT JOIN seeds USING (test_id, channel_id, window_no, db_pos, signal)
)
SELECT test_id, channel_id, signal,
    count(*) FILTER (origin = 'null') AS n_null,
    count(*) FILTER (origin = 'zeroed') AS n_zeroed,
    count(*) FILTER (origin = 'measured') AS n_measured,
    count(*) FILTER (origin = 'forward') AS n_forward,
    count(*) FILTER (origin = 'backward') AS n_backward
FROM classed
GROUP BY ALL
