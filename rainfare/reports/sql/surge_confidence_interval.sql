WITH sides AS (
    SELECT pickup_borough, is_bad_weather, count(*) AS n, avg(surge_multiplier) AS mean,
           var_samp(surge_multiplier) / (n * mean * mean) AS relative_variance
    FROM silver WHERE surge_multiplier > 0 GROUP BY 1, 2 HAVING n >= 40
)
SELECT good.pickup_borough, good.n AS trips_good, bad.n AS trips_bad, bad.mean / good.mean AS surge_ratio,
       surge_ratio * (1 - 1.96 * sqrt(good.relative_variance + bad.relative_variance)) AS ratio_low,
       surge_ratio * (1 + 1.96 * sqrt(good.relative_variance + bad.relative_variance)) AS ratio_high
FROM sides good JOIN sides bad ON good.pickup_borough IS NOT DISTINCT FROM bad.pickup_borough
WHERE bad.is_bad_weather AND NOT good.is_bad_weather
