WITH drains AS (
    SELECT 'bronze_trips' AS table_name, ingestion_ts, count(*) AS row_count, max(kafka_ts) AS newest_message
    FROM trip_rows GROUP BY ingestion_ts
    UNION ALL
    SELECT 'bronze_weather', ingestion_ts, count(*), max(kafka_ts) FROM weather_rows GROUP BY ingestion_ts
)
SELECT *, floor(epoch(ingestion_ts - newest_message))::BIGINT AS lag_seconds,
       floor(epoch(ingestion_ts - lag(ingestion_ts) OVER in_order))::BIGINT AS gap_seconds,
       lag_seconds <= 3600 AS is_fresh, gap_seconds <= 90000 AS on_schedule,
       2 * row_count >= lag(row_count) OVER in_order AS volume_ok
FROM drains WINDOW in_order AS (PARTITION BY table_name ORDER BY ingestion_ts)
