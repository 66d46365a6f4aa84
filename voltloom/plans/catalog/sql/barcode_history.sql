-- uses: as_of
WITH labelled AS (
    SELECT cell_barcode, test_id, channel_id, first_start_datetime AS began,
        if(last_end_datetime = 0, now_seconds, last_end_datetime) AS ended
    FROM run_windows, as_of
    WHERE cell_barcode <> ''
), intrusions AS (
    -- Windows that begin while another unit has the cell, and their own unit does not.
    SELECT a.cell_barcode, a.test_id, a.channel_id
    FROM labelled a
    JOIN labelled b ON b.cell_barcode = a.cell_barcode AND b.ended > a.began
        AND [b.began, b.test_id, b.channel_id] < [a.began, a.test_id, a.channel_id]
    WHERE a.began < a.ended
    GROUP BY a.cell_barcode, a.test_id, a.channel_id, a.began
    HAVING bool_and([b.test_id, b.channel_id] <> [a.test_id, a.channel_id])
), uses AS (
    SELECT cell_barcode, test_id, channel_id, min(began) AS first_start, max(ended) AS last_end
    FROM labelled
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY cell_barcode ORDER BY first_start, test_id, channel_id)
        AS use_no,
    EXISTS (
        FROM intrusions i
        WHERE (i.cell_barcode, i.test_id, i.channel_id) = (u.cell_barcode, u.test_id, u.channel_id)
    ) AS is_clash
FROM uses u
