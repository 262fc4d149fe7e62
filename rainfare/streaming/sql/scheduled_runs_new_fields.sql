-- Run 0 is the history, runs 1 to 3 are the days from 2026-03-19 on, and later ones stand for the stream.
WITH runs AS (
    SELECT run, DATE '2026-03-18' + run::INT AS day FROM range(1, 4) t(run)
), stored AS (
    SELECT * REPLACE (CASE WHEN landed_by > 1 THEN booking_channel END AS booking_channel,
                      CASE WHEN landed_by > 1 THEN wait_time_min END AS wait_time_min)
    FROM (
        SELECT *, if(ingestion_ts IS NULL, greatest(kafka_ts::DATE - DATE '2026-03-18', 1), 0) AS landed_by
        FROM all_trip_rows
    )
), winners AS (
    SELECT DISTINCT ON (run, trip_id) * FROM stored JOIN runs ON landed_by <= run WHERE is_valid
    ORDER BY landed_by DESC, ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
), layers AS (
    SELECT 'bronze' AS layer, * FROM stored
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM winners WHERE pickup_date = day
    UNION ALL BY NAME SELECT 'quarantine' AS layer, * FROM stored WHERE NOT is_valid OR pickup_ts IS NULL
)
SELECT layer, kafka_partition, kafka_offset, trip_id, CASE WHEN layer = 'silver' THEN pickup_date END AS pickup_date,
       fare_amount, booking_channel, wait_time_min
FROM layers
