SELECT n.trip_id, n.pickup_ts, n.pickup_date, n.pickup_zone_id, n.fare_amount, n.tip_amount, n.total_amount,
       n.kafka_partition, n.kafka_offset, n.ingestion_ts,
       CASE WHEN o.pickup_date IS NULL THEN 'inserted' WHEN o.ingestion_ts = n.ingestion_ts THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM trips n LEFT JOIN old_trips o ON o.trip_id IS NOT DISTINCT FROM n.trip_id
