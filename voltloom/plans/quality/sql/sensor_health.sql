-- uses: first_aux_readings
WITH samples AS (
    SELECT * FROM first_aux_readings WHERE data_type = 1 AND date_time > 0
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY db, auxch_id ORDER BY date_time)
        - row_number() OVER (PARTITION BY db, auxch_id, data_value ORDER BY date_time) AS island
    FROM samples
    WHERE data_value IS NOT NULL
), longest AS (
    SELECT db, auxch_id, count(*) AS n, min(date_time) AS stuck_from
    FROM islands
    GROUP BY db, auxch_id, data_value, island
    QUALIFY row_number() OVER (PARTITION BY db, auxch_id ORDER BY n DESC, stuck_from) = 1
)
SELECT db, auxch_id, count(*) AS n_samples, count(*) FILTER (data_value IS NULL) AS n_missing,
    count(*) FILTER (data_value NOT BETWEEN -50 AND 200) AS n_implausible,
    coalesce(n, 0) AS longest_stuck, stuck_from
FROM samples LEFT JOIN longest USING (db, auxch_id)
GROUP BY ALL
