SELECT delay_hours, count(*) AS messages, max(share) AS cumulative_share
FROM (
    SELECT greatest(floor(epoch(kafka_ts - pickup_ts) / 3600), -1)::BIGINT AS delay_hours,
           cume_dist() OVER (ORDER BY delay_hours) AS share
    FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM trip_rows ORDER BY ingestion_ts)
    WHERE pickup_ts IS NOT NULL
) GROUP BY ALL
