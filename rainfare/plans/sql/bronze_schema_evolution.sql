SELECT kafka_partition, kafka_offset, trip_id, fare_amount, booking_channel, wait_time_min FROM all_trip_rows
