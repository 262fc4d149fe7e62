-- Messages have no ingestion time yet and sort first, because the run lands them after everything else.
WITH latest_trips AS (
    SELECT DISTINCT ON (trip_id) * FROM all_trip_rows WHERE is_valid
    ORDER BY ingestion_ts DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC
), latest_weather AS (
    SELECT DISTINCT ON (obs_hour) obs_hour, is_bad_weather FROM all_weather_rows
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC
)
SELECT pickup_borough, pickup_zone_name, pickup_hour,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       avg(fare_amount) FILTER (NOT is_bad_weather) AS fare_good, avg(fare_amount) FILTER (is_bad_weather) AS fare_bad,
       fare_bad / fare_good - 1 AS fare_uplift_pct,
       avg(surge_multiplier) FILTER (NOT is_bad_weather) AS surge_good,
       avg(surge_multiplier) FILTER (is_bad_weather) AS surge_bad
FROM latest_trips LEFT JOIN latest_weather ON pickup_hour = obs_hour
WHERE pickup_date = DATE '2026-03-15' GROUP BY 1, 2, 3
