SELECT pickup_zone_id AS zone_id, pickup_zone_name AS zone_name, pickup_borough AS borough
FROM trips GROUP BY ALL HAVING zone_id IS NOT NULL
