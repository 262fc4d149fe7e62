SELECT coalesce(o.pickup_date, n.pickup_date) AS pickup_date,
       count(o.pickup_date) AS trips_before, count(n.pickup_date) AS trips_after,
       count(*) FILTER (o.pickup_date IS NULL) AS added, count(*) FILTER (n.pickup_date IS NULL) AS removed,
       count(*) FILTER (o.ingestion_ts <> n.ingestion_ts OR o.kafka_offset <> n.kafka_offset
                        OR o.kafka_partition <> n.kafka_partition) AS replaced,
       added + removed + replaced > 0 AS rebuilt
FROM old_trips o FULL JOIN trips n ON o.trip_id IS NOT DISTINCT FROM n.trip_id AND o.pickup_date = n.pickup_date
GROUP BY 1
