SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       sum(coalesce(total_amount, 0)) AS revenue,
       avg(trip_duration_min) FILTER (trip_duration_min > 0 AND NOT is_bad_weather) AS minutes_good,
       avg(trip_duration_min) FILTER (trip_duration_min > 0 AND is_bad_weather) AS minutes_bad
FROM silver WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY ALL
