SELECT pickup_borough, hour_of_day,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       avg(fare_amount) FILTER (NOT is_bad_weather) AS fare_good, avg(fare_amount) FILTER (is_bad_weather) AS fare_bad,
       fare_bad / fare_good - 1 AS fare_uplift_pct
FROM live_trips LEFT JOIN live_weather ON pickup_hour = obs_hour GROUP BY 1, 2
