SELECT pickup_borough, s.is_bad_weather AS bad_in_city, w.is_bad_weather AS bad_in_borough,
       count(*) AS trips, avg(surge_multiplier) AS avg_surge
FROM silver s LEFT JOIN borough_weather w ON pickup_borough = borough AND pickup_hour = w.obs_hour
GROUP BY ALL
