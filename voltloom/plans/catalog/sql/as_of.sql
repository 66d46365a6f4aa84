-- The moment as of which the named queries report by default.
SELECT CAST(1706745600 AS BIGINT) AS now_seconds, 17067456000000000 AS now_tick
