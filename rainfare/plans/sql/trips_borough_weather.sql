SELECT trip_id, pickup_borough, pickup_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
FROM trips LEFT JOIN borough_weather ON pickup_borough = borough AND pickup_hour = obs_hour
