SELECT msg_partition, msg_offset, trip_id, pickup_hour, pickup_zone_id, fare_amount, surge_multiplier,
       temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
FROM sent_trips LEFT JOIN live_weather ON pickup_hour = obs_hour WHERE is_valid AND pickup_ts IS NOT NULL
