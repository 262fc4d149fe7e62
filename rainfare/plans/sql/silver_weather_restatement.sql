SELECT trip_id, pickup_hour, n.temperature_c, n.precipitation_mm, n.wind_speed_kmh, n.weather_code,
       o.is_bad_weather AS was_bad_weather, n.is_bad_weather
FROM old_silver o LEFT JOIN weather n ON pickup_hour = n.obs_hour
WHERE o.temperature_c IS DISTINCT FROM n.temperature_c OR o.precipitation_mm IS DISTINCT FROM n.precipitation_mm
   OR o.wind_speed_kmh IS DISTINCT FROM n.wind_speed_kmh OR o.weather_code IS DISTINCT FROM n.weather_code
