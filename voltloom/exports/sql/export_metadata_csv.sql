-- uses: channel_metadata
SELECT * REPLACE (
    nullif(databases, '') AS databases,
    nullif(schedule_name, '') AS schedule_name,
    nullif(cell_barcode, '') AS cell_barcode,
    if(isnan(nominal_capacity), NULL, nominal_capacity) AS nominal_capacity,
    nullif(remarks, '') AS remarks
)
FROM channel_metadata
