-- uses: cell_stresses
-- Least squares in two steps: take out what cold explains, then regress the rest on rate.
WITH by_cold AS (
    SELECT regr_slope(rate, cold) AS rate_slope, regr_slope(log_life, cold) AS life_slope
    FROM cell_stresses
), by_rate AS (
    SELECT count(*) AS n_units,
        if(
            count(*) >= 10 AND min(cold) < max(cold) AND min(rate) < max(rate)
                AND abs(corr(rate, cold)) < 1 - 1e-12,
            regr_slope(log_life - life_slope * cold, rate - rate_slope * cold),
            NULL
        ) AS rate_coefficient
    FROM cell_stresses, by_cold
), solved AS (
    SELECT *, life_slope - rate_coefficient * rate_slope AS cold_coefficient FROM by_rate, by_cold
)
SELECT n_units, avg(log_life - rate_coefficient * rate - cold_coefficient * cold) AS intercept,
    rate_coefficient, cold_coefficient,
    stddev_pop(log_life - rate_coefficient * rate - cold_coefficient * cold) AS rmse
FROM solved LEFT JOIN cell_stresses ON true
GROUP BY n_units, rate_coefficient, cold_coefficient
