SELECT pickup_borough, pickup_zone_name, pickup_hour,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       avg(fare_amount) FILTER (NOT is_bad_weather) AS fare_good, avg(fare_amount) FILTER (is_bad_weather) AS fare_bad,
       fare_bad / fare_good - 1 AS fare_uplift_pct,
       avg(surge_multiplier) FILTER (NOT is_bad_weather) AS surge_good,
       avg(surge_multiplier) FILTER (is_bad_weather) AS surge_bad
FROM silver GROUP BY 1, 2, 3
