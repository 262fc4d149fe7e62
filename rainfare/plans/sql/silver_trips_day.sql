SELECT kafka_key, kafka_partition, kafka_offset, kafka_ts, trip_id, vendor_id, pickup_datetime, dropoff_datetime,
       passenger_count, trip_distance, trip_duration_min, pickup_zone_id, dropoff_zone_id, pickup_zone_name,
       pickup_borough, dropoff_borough, fare_amount, surge_multiplier, total_amount, tip_amount, tolls_amount,
       payment_type, ingestion_date, ingestion_ts, pickup_ts, pickup_date, pickup_hour,
       temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
FROM silver WHERE pickup_date = DATE '2026-03-05'
