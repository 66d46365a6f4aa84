SELECT 17067486000000000 AS now_tick
