-- Without the two ingestion columns, which follow the clock.
SELECT kafka_key, kafka_partition, kafka_offset, kafka_ts, observation_time, latitude, longitude,
       temperature_c, precipitation_mm, wind_speed_kmh, weather_code, ingested_at
FROM sent_weather
