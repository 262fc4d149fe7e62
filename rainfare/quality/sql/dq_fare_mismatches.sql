SELECT trip_id, fare_amount, 2.5 + 2.75 * trip_distance + 0.35 * trip_duration_min::DOUBLE AS expected_fare,
       total_amount, fare_amount * surge_multiplier + tip_amount + tolls_amount AS expected_total,
       (abs(fare_amount - expected_fare) > 0.016) IS TRUE AS fare_off,
       (abs(total_amount - expected_total) > 0.016) IS TRUE AS total_off
FROM trips WHERE fare_off OR total_off
