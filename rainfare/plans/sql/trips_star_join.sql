SELECT trip_id, pickup_zone_id, pickup.zone_name AS pickup_zone, pickup.borough AS pickup_zone_borough,
       dropoff_zone_id, dropoff.zone_name AS dropoff_zone, dropoff.borough AS dropoff_zone_borough,
       payment_label, total_amount
FROM trips
LEFT JOIN zones pickup ON pickup.zone_id = pickup_zone_id
LEFT JOIN zones dropoff ON dropoff.zone_id = dropoff_zone_id
