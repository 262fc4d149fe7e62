SELECT trip_id,
       count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, trip_duration_min,
                       pickup_zone_id, dropoff_zone_id, pickup_zone_name, pickup_borough, dropoff_borough, fare_amount,
                       surge_multiplier, total_amount, tip_amount, tolls_amount, payment_type)) AS versions,
       count(DISTINCT (kafka_partition, kafka_offset)) AS messages, count(DISTINCT pickup_date) AS pickup_dates,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM trip_rows WHERE trip_id IS NOT NULL GROUP BY ALL HAVING versions > 1
