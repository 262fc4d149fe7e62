-- Relations that the other statements share. All times are UTC, without a zone.
time_text AS (
    SELECT '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?' AS readable,
           '^(.{16}(:[\d.]+)?)$' AS without_zone
),
trip_objects AS (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) AND regexp_matches(decode(msg_value), '^\s*\{')
                   THEN decode(msg_value)::JSON END AS payload
    FROM trip_messages
),
weather_objects AS (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) AND regexp_matches(decode(msg_value), '^\s*\{')
                   THEN decode(msg_value)::JSON END AS payload
    FROM weather_messages
),
-- A JSON number is read from its JSON text, so that a quoted number keeps its quotes and fails the cast.
typed_trip_messages AS (
    SELECT decode(msg_key) AS kafka_key, msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_ts AS kafka_ts,
           json_extract_string(COLUMNS('^(trip_id|.*_datetime|.*_name|.*_borough|booking_channel)$'), '$'),
           TRY_CAST(regexp_extract(COLUMNS('^(vendor_id|.*_count|.*_min|.*_zone_id|payment_type)$')::VARCHAR, '^-?\d+$')
                    AS INTEGER),
           TRY_CAST(COLUMNS('^(trip_distance|.*_amount|surge_multiplier)$')::VARCHAR AS DOUBLE)
    FROM (
        SELECT msg_key, msg_partition, msg_offset, msg_ts, unnest(from_json(payload, '{
            "trip_id": "JSON", "vendor_id": "JSON", "pickup_datetime": "JSON", "dropoff_datetime": "JSON",
            "passenger_count": "JSON", "trip_distance": "JSON", "trip_duration_min": "JSON", "pickup_zone_id": "JSON",
            "dropoff_zone_id": "JSON", "pickup_zone_name": "JSON", "pickup_borough": "JSON", "dropoff_borough": "JSON",
            "fare_amount": "JSON", "surge_multiplier": "JSON", "total_amount": "JSON", "tip_amount": "JSON",
            "tolls_amount": "JSON", "payment_type": "JSON", "booking_channel": "JSON", "wait_time_min": "JSON"}'))
        FROM trip_objects
    )
),
typed_weather_messages AS (
    SELECT decode(msg_key) AS kafka_key, msg_partition AS kafka_partition, msg_offset AS kafka_offset, msg_ts AS kafka_ts,
           payload ->> 'observation_time' AS observation_time,
           TRY_CAST((payload -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST((payload -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
           TRY_CAST((payload -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
           TRY_CAST((payload -> 'precipitation_mm')::VARCHAR AS DOUBLE) AS precipitation_mm,
           TRY_CAST((payload -> 'wind_speed_kmh')::VARCHAR AS DOUBLE) AS wind_speed_kmh,
           TRY_CAST(regexp_extract((payload -> 'weather_code')::VARCHAR, '^-?\d+$') AS INTEGER) AS weather_code,
           payload ->> 'ingested_at' AS ingested_at
    FROM weather_objects
),
-- Bronze rows together with the messages still in the topics, which have no ingestion time yet.
all_trip_rows AS NOT MATERIALIZED (
    SELECT *, pickup_ts::DATE AS pickup_date, date_trunc('hour', pickup_ts) AS pickup_hour,
           hour(pickup_ts)::INTEGER AS hour_of_day,
           CASE WHEN hour_of_day < 6 THEN 'late_night' WHEN hour_of_day < 10 THEN 'morning_rush'
                WHEN hour_of_day < 16 THEN 'midday' WHEN hour_of_day < 20 THEN 'evening_rush' ELSE 'night' END AS daypart,
           CASE payment_type WHEN 1 THEN 'credit' WHEN 2 THEN 'cash' WHEN 3 THEN 'no charge' WHEN 4 THEN 'dispute'
           END AS payment_label,
           (fare_amount > 0 AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 6) IS TRUE AS is_valid
    FROM (
        SELECT r.* REPLACE (timezone('UTC', kafka_ts) AS kafka_ts, timezone('UTC', ingestion_ts) AS ingestion_ts),
               CASE WHEN regexp_full_match(COLUMNS('(.*)_datetime'), readable) THEN
                   timezone('UTC', TRY_CAST(regexp_replace(COLUMNS('(.*)_datetime'), without_zone, '\1Z') AS TIMESTAMPTZ))
               END AS "\1_ts"
        FROM (FROM bronze_trips UNION ALL BY NAME FROM typed_trip_messages) r, time_text
    )
),
all_weather_rows AS NOT MATERIALIZED (
    SELECT *, date_trunc('hour', observation_time_ts) AS obs_hour,
           precipitation_mm >= 1 OR wind_speed_kmh >= 30 AS is_bad_weather
    FROM (
        SELECT r.* REPLACE (timezone('UTC', kafka_ts) AS kafka_ts, timezone('UTC', ingestion_ts) AS ingestion_ts),
               CASE WHEN regexp_full_match(COLUMNS('(observation_time|ingested_at)'), readable) THEN
                   timezone('UTC', TRY_CAST(
                       regexp_replace(COLUMNS('(observation_time|ingested_at)'), without_zone, '\1Z') AS TIMESTAMPTZ))
               END AS "\1_ts"
        FROM (FROM bronze_weather UNION ALL BY NAME FROM typed_weather_messages) r, time_text
    )
),
trip_rows AS (FROM all_trip_rows WHERE ingestion_date IS NOT NULL),
weather_rows AS (FROM all_weather_rows WHERE ingestion_date IS NOT NULL),
sent_trips AS (
    SELECT *, kafka_partition AS msg_partition, kafka_offset AS msg_offset, kafka_ts AS msg_ts
    FROM all_trip_rows WHERE ingestion_date IS NULL
),
sent_weather AS (FROM all_weather_rows WHERE ingestion_date IS NULL),
winning_rows AS (
    FROM trip_rows WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC) = 1
),
trips AS (FROM winning_rows WHERE pickup_ts IS NOT NULL),
weather AS (
    SELECT DISTINCT ON (obs_hour)
           obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, ingested_at, is_bad_weather
    FROM weather_rows WHERE obs_hour IS NOT NULL
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
),
silver AS (FROM trips LEFT JOIN weather ON pickup_hour = obs_hour),
-- The same, as known at the default cutoff.
old_trips AS (
    FROM (
        SELECT DISTINCT ON (trip_id) * FROM trip_rows WHERE is_valid AND ingestion_ts <= TIMESTAMP '2026-03-09 12:00:00'
        ORDER BY ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
    ) WHERE pickup_ts IS NOT NULL
),
old_weather AS (
    SELECT DISTINCT ON (obs_hour) obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
    FROM weather_rows WHERE ingestion_ts <= TIMESTAMP '2026-03-09 12:00:00'
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
),
old_silver AS (FROM old_trips LEFT JOIN old_weather ON pickup_hour = obs_hour),
-- The same, from the topics alone.
live_trips AS (
    FROM (
        SELECT DISTINCT ON (trip_id) * FROM sent_trips WHERE is_valid
        ORDER BY msg_ts DESC, msg_offset DESC, msg_partition DESC
    ) WHERE pickup_ts IS NOT NULL
),
live_weather AS (
    SELECT DISTINCT ON (obs_hour)
           obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, ingested_at, is_bad_weather,
           count(*) OVER (PARTITION BY obs_hour) AS readings
    FROM sent_weather WHERE obs_hour IS NOT NULL
    ORDER BY ingested_at DESC NULLS LAST, kafka_offset DESC, kafka_partition DESC
),
borough_weather AS (
    SELECT DISTINCT ON (borough, obs_hour)
           borough, obs_hour, site_id, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, is_bad_weather
    FROM weather_rows JOIN weather_sites USING (latitude, longitude) WHERE obs_hour IS NOT NULL
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
),
zones AS (SELECT DISTINCT ON (zone_id) * FROM zone_snapshots ORDER BY snapshot_date DESC)
