SELECT trip_id, pickup_ts, pickup_date, pickup_zone_id, dropoff_zone_id, fare_amount, tip_amount, total_amount,
       msg_partition, msg_offset, msg_ts
FROM live_trips
