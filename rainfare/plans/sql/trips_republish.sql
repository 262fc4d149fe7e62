-- Without msg_value, whose spelling is free.
SELECT kafka_partition, kafka_offset, kafka_ts, trip_id AS msg_key
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM trip_rows ORDER BY ingestion_ts)
WHERE coalesce(trip_id, pickup_datetime, dropoff_datetime, pickup_zone_name, pickup_borough, dropoff_borough) IS NOT NULL
   OR coalesce(vendor_id, passenger_count, trip_duration_min, pickup_zone_id, dropoff_zone_id, payment_type) IS NOT NULL
   OR coalesce(trip_distance, fare_amount, surge_multiplier, total_amount, tip_amount, tolls_amount) IS NOT NULL
