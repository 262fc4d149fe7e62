SELECT vendor_id, count(*) AS row_count,
       count(*) FILTER (trip_id || pickup_datetime || dropoff_datetime || pickup_zone_id || dropoff_zone_id || fare_amount
                        || total_amount || passenger_count || trip_distance IS NULL) AS missing_required,
       count(*) FILTER (fare_amount <= 0) AS fare_not_positive,
       count(*) FILTER (total_amount < fare_amount) AS total_below_fare,
       count(*) FILTER (pickup_zone_id IS DISTINCT FROM pickup.zone_id
                        OR dropoff_zone_id IS DISTINCT FROM dropoff.zone_id) AS unknown_zone,
       count(*) FILTER (passenger_count NOT BETWEEN 1 AND 6) AS passengers_out_of_range,
       count(*) FILTER (surge_multiplier NOT IN (1, 1.25, 1.5, 2)) AS surge_not_allowed
FROM bronze_trips
LEFT JOIN zones pickup ON pickup.zone_id = pickup_zone_id
LEFT JOIN zones dropoff ON dropoff.zone_id = dropoff_zone_id
GROUP BY ALL
