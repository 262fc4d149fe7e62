SELECT hour_of_day, count(*) AS trips, count(*) / (SELECT count(*) FROM trips) AS trip_share
FROM trips GROUP BY hour_of_day ORDER BY hour_of_day
