-- uses: cycle_life
WITH exits AS (
    SELECT schedule_name, coalesce(life, last_cycle) AS "cycle", life FROM cycle_life
), counted AS (
    SELECT a.schedule_name, a."cycle", count(*) AS n_at_risk,
        count(*) FILTER (b."cycle" = a."cycle" AND b.life IS NOT NULL) AS n_failed,
        count(*) FILTER (b."cycle" = a."cycle" AND b.life IS NULL) AS n_censored
    FROM (SELECT DISTINCT schedule_name, "cycle" FROM exits) a
    JOIN exits b ON a.schedule_name IS NOT DISTINCT FROM b.schedule_name AND b."cycle" >= a."cycle"
    GROUP BY ALL
)
SELECT *,
    product(1 - n_failed / n_at_risk) OVER (PARTITION BY schedule_name ORDER BY "cycle") AS survival
FROM counted
