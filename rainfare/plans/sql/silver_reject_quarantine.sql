SELECT kafka_partition, kafka_offset, ingestion_ts, trip_id, pickup_datetime, fare_amount, passenger_count, trip_distance,
       concat_ws(',', if((fare_amount > 0) IS TRUE, NULL, 'fare'),
                      if((passenger_count BETWEEN 1 AND 6) IS TRUE, NULL, 'passengers'),
                      if((trip_distance > 0) IS TRUE, NULL, 'distance'),
                      if(pickup_ts IS NOT NULL, NULL, 'pickup_time')) AS reasons
FROM trip_rows WHERE reasons <> ''
