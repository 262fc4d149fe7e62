WITH stored AS (
    FROM (
        SELECT DISTINCT ON (d, trip_id) *
        FROM (SELECT DISTINCT pickup_date AS d FROM trip_rows) JOIN trip_rows ON ingestion_date <= d + 1 WHERE is_valid
        ORDER BY ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
    ) WHERE pickup_date = d
)
SELECT coalesce(s.pickup_date, c.pickup_date) AS pickup_date,
       count(s.pickup_date) AS stored_trips, count(c.pickup_date) AS current_trips,
       count(*) FILTER (s.pickup_date IS NULL) AS missing, count(*) FILTER (c.pickup_date IS NULL) AS surplus,
       count(*) FILTER (s.kafka_offset <> c.kafka_offset OR s.kafka_partition <> c.kafka_partition) AS outdated,
       missing + surplus + outdated > 0 AS needs_rerun
FROM stored s FULL JOIN trips c ON s.trip_id IS NOT DISTINCT FROM c.trip_id AND s.pickup_date = c.pickup_date
GROUP BY 1
