SELECT pickup_borough, pickup_zone_name, pickup_hour, is_bad_weather, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(surge_multiplier) AS avg_surge, precipitation_mm AS avg_precip_mm, wind_speed_kmh AS avg_wind_kmh
FROM silver GROUP BY ALL
