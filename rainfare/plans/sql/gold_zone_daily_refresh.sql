SELECT pickup_date, pickup_zone_id, count(*) AS trips,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       sum(coalesce(total_amount, 0)) AS revenue,
       avg(fare_amount) FILTER (NOT is_bad_weather) AS fare_good, avg(fare_amount) FILTER (is_bad_weather) AS fare_bad
FROM silver GROUP BY ALL
