-- Without the two ingestion columns, which follow the clock.
SELECT kafka_key, kafka_partition, kafka_offset, kafka_ts, trip_id, vendor_id, pickup_datetime, dropoff_datetime,
       passenger_count, trip_distance, trip_duration_min, pickup_zone_id, dropoff_zone_id, pickup_zone_name,
       pickup_borough, dropoff_borough, fare_amount, surge_multiplier, total_amount, tip_amount, tolls_amount, payment_type
FROM sent_trips
