SELECT pickup_hour AS window_start, pickup_hour + INTERVAL 1 HOUR AS window_end, pickup_zone_id,
       count(*) AS trips, sum(coalesce(total_amount, 0)) AS revenue, avg(surge_multiplier) AS avg_surge
FROM (
    SELECT DISTINCT ON (pickup_hour, trip_id) * FROM sent_trips
    WHERE is_valid AND trip_id IS NOT NULL AND msg_ts BETWEEN pickup_ts AND pickup_ts + INTERVAL 6 HOUR
    ORDER BY msg_ts, msg_offset, msg_partition
) GROUP BY ALL
