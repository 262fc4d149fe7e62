WITH messages AS (
    SELECT 'bronze_trips' AS table_name, *,
           (SELECT max(kafka_offset) FROM bronze_trips WHERE kafka_partition = msg_partition) AS last_landed
    FROM trip_messages
    UNION ALL
    SELECT 'bronze_weather', *, (SELECT max(kafka_offset) FROM bronze_weather WHERE kafka_partition = msg_partition)
    FROM weather_messages
)
SELECT table_name, msg_partition AS kafka_partition, last_landed,
       count(*) FILTER ((msg_offset <= last_landed) IS NOT TRUE) AS waiting,
       timezone('UTC', min(msg_ts) FILTER ((msg_offset <= last_landed) IS NOT TRUE)) AS oldest_waiting,
       greatest(coalesce(min(msg_offset) - last_landed - 1, 0), 0) AS expired_unread
FROM messages GROUP BY table_name, msg_partition, last_landed
