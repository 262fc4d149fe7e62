SELECT trip_id, pickup_ts, pickup_date, pickup_zone_id, fare_amount, tip_amount, total_amount, ingestion_ts,
       temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
FROM old_silver
