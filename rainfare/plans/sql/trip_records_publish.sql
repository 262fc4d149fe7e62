-- Without msg_value, whose spelling is free.
SELECT source_file || ':' || row_no AS trip_id, vendor_id,
       strftime(timezone('UTC', pickup_at), '%Y-%m-%dT%H:%M:%SZ') AS pickup_datetime,
       strftime(timezone('UTC', dropoff_at), '%Y-%m-%dT%H:%M:%SZ') AS dropoff_datetime,
       CASE WHEN passenger_count = floor(passenger_count) THEN TRY_CAST(passenger_count AS INTEGER) END AS passenger_count,
       trip_distance, TRY_CAST((epoch_us(dropoff_at) - epoch_us(pickup_at)) // 60000000 AS INTEGER) AS trip_duration_min,
       pu_location_id AS pickup_zone_id, do_location_id AS dropoff_zone_id,
       pickup.zone_name AS pickup_zone_name, pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough,
       fare_amount, NULL::DOUBLE AS surge_multiplier, total_amount, tip_amount, tolls_amount, payment_type,
       trip_id AS msg_key
FROM trip_records
LEFT JOIN zones pickup ON pickup.zone_id = pu_location_id
LEFT JOIN zones dropoff ON dropoff.zone_id = do_location_id
