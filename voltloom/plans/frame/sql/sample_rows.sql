-- uses: time_in_step
SELECT * FROM time_in_step WHERE Step_Time IS DISTINCT FROM 0
