SELECT 17067471000000000 AS now_tick
