-- uses: voltage_samples
SELECT *, median(voltage) OVER around AS median_voltage
FROM voltage_samples
WINDOW around AS (
    PARTITION BY db, channel_id ORDER BY date_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
)
QUALIFY count(*) OVER around = 5 AND abs(voltage - median_voltage) > 0.5
