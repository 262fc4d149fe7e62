-- Messages have no ingestion time and sort first; only among them does the time of sending count.
WITH latest_trips AS (
    SELECT DISTINCT ON (trip_id) * FROM all_trip_rows WHERE is_valid
    ORDER BY ingestion_ts DESC NULLS FIRST, CASE WHEN ingestion_ts IS NULL THEN kafka_ts END DESC,
             kafka_offset DESC, kafka_partition DESC
), latest_weather AS (
    SELECT DISTINCT ON (obs_hour) obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, is_bad_weather
    FROM all_weather_rows
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC
)
SELECT trip_id, pickup_ts, pickup_date, pickup_hour, pickup_zone_id, dropoff_zone_id, pickup_borough, dropoff_borough,
       daypart, passenger_count, trip_distance, trip_duration_min, fare_amount, tip_amount, tolls_amount, total_amount,
       surge_multiplier, tip_amount / fare_amount AS tip_rate, total_amount / trip_distance AS revenue_per_mile,
       payment_type, temperature_c, precipitation_mm, wind_speed_kmh, is_bad_weather
FROM latest_trips LEFT JOIN latest_weather ON pickup_hour = obs_hour
WHERE pickup_ts IS NOT NULL
