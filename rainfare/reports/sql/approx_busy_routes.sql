SELECT pickup_zone_id, dropoff_zone_id, count(*) AS estimated_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM trips WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY 1, 2
QUALIFY estimated_trips >= 0.002 * total_trips
