SELECT 'bronze_trips' AS table_name, kafka_partition, kafka_offset, kafka_key, kafka_ts, trip_id, fare_amount
FROM sent_trips
UNION ALL BY NAME
SELECT 'bronze_weather' AS table_name, kafka_partition, kafka_offset, kafka_key, kafka_ts, observation_time, precipitation_mm
FROM sent_weather
