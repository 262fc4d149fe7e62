SELECT DISTINCT ON (trip_id)
       trip_id, msg_partition, msg_offset, msg_ts, pickup_datetime, pickup_zone_id, fare_amount, total_amount
FROM sent_trips WHERE trip_id IS NOT NULL ORDER BY msg_ts, msg_offset, msg_partition
