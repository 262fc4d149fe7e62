WITH offsets AS (
    SELECT table_name, kafka_partition, kafka_offset, count(*) AS n, count(DISTINCT ingestion_ts) AS drains,
           kafka_offset - lag(kafka_offset) OVER (PARTITION BY table_name, kafka_partition ORDER BY kafka_offset) - 1 AS gap
    FROM (
        SELECT 'bronze_trips' AS table_name, kafka_partition, kafka_offset, ingestion_ts FROM bronze_trips
        UNION ALL
        SELECT 'bronze_weather', kafka_partition, kafka_offset, ingestion_ts FROM bronze_weather
    ) GROUP BY 1, 2, 3
)
SELECT table_name, kafka_partition, sum(n)::BIGINT AS row_count, count(*) AS messages,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (drains > 1) AS reread_messages
FROM offsets GROUP BY ALL
