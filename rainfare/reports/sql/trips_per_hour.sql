SELECT pickup_hour, count(*) AS trips FROM trips GROUP BY ALL ORDER BY pickup_hour
