-- uses: align_streams
WITH clock AS (
    SELECT * EXCLUDE (first_tick), true AS on_clock
    FROM (
        SELECT test_id, channel_id, window_no, db_pos, first_tick,
            unnest(range(first_tick // 6000000000 * 6000000000, last_tick + 1, 6000000000))
                AS date_time
        FROM (
            SELECT test_id, channel_id, window_no, db_pos,
                min(date_time) AS first_tick, max(date_time) AS last_tick
            FROM align_streams
            GROUP BY ALL
        )
    )
    WHERE date_time >= first_tick
), merged AS (
    SELECT *, if(Voltage IS NULL, NULL, {'tick': date_time, 'y': Voltage}) AS v,
        if(Temperature IS NULL, NULL, {'tick': date_time, 'y': Temperature}) AS t
    FROM align_streams FULL JOIN clock USING (test_id, channel_id, window_no, db_pos, date_time)
), bracketed AS (
    SELECT test_id, channel_id, window_no, db_pos, date_time, on_clock, Voltage, Temperature,
        last_value(Step_Index IGNORE NULLS) OVER forwards AS Step_Index,
        last_value(Cycle_Index IGNORE NULLS) OVER forwards AS Cycle_Index,
        last_value("Current" IGNORE NULLS) OVER forwards AS "Current",
        last_value(v IGNORE NULLS) OVER forwards AS v0,
        last_value(v IGNORE NULLS) OVER backwards AS v1,
        last_value(t IGNORE NULLS) OVER forwards AS t0,
        last_value(t IGNORE NULLS) OVER backwards AS t1
    FROM merged
    WINDOW forwards AS (PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time),
        backwards AS (PARTITION BY test_id, channel_id, window_no, db_pos ORDER BY date_time DESC)
)
SELECT test_id, channel_id, window_no, db_pos, date_time, Step_Index, Cycle_Index, "Current",
    coalesce(Voltage, v0.y + (v1.y - v0.y) * (date_time - v0.tick) / (v1.tick - v0.tick))
        AS Voltage,
    coalesce(Temperature, t0.y + (t1.y - t0.y) * (date_time - t0.tick) / (t1.tick - t0.tick))
        AS Temperature
FROM bracketed
WHERE on_clock
