-- uses: first_aux_readings
SELECT *, temperature - baseline AS rise
FROM (
    SELECT db, auxch_id, date_time, data_value AS temperature,
        min(data_value) OVER (
            PARTITION BY db, auxch_id ORDER BY date_time RANGE 36000000000 PRECEDING
        ) AS baseline
    FROM first_aux_readings
    WHERE data_type = 1 AND data_value BETWEEN -50 AND 200
)
WHERE temperature - baseline >= 10
