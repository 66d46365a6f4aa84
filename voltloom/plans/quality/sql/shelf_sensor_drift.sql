-- uses: first_aux_readings
WITH hourly AS (
    SELECT db, auxch_id, date_time // 36000000000 AS hour_no, avg(data_value) AS celsius
    FROM first_aux_readings
    WHERE data_type = 1 AND date_time > 0 AND data_value BETWEEN -50 AND 200
    GROUP BY ALL
)
SELECT db, a.auxch_id AS shelf_sensor, count(*) AS n_hours,
    avg(b.celsius - a.celsius) AS mean_difference,
    round(24 * regr_slope(b.celsius - a.celsius, hour_no), 4) * if(count(*) > 1, 1, NULL)
        AS degrees_per_day
FROM hourly a JOIN hourly b USING (db, hour_no)
WHERE a.auxch_id IN (49, 51, 53, 55, 57, 59) AND b.auxch_id = a.auxch_id + 1
GROUP BY db, a.auxch_id
