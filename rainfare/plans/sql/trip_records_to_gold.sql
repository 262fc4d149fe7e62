-- Weather messages have no ingestion time yet and sort first, because the run lands them after everything else.
WITH latest_weather AS (
    SELECT DISTINCT ON (obs_hour) obs_hour, is_bad_weather FROM all_weather_rows
    ORDER BY ingested_at DESC NULLS LAST, ingestion_ts DESC NULLS FIRST, kafka_offset DESC, kafka_partition DESC
), rides AS (
    SELECT pu_location_id, fare_amount, timezone('UTC', pickup_at) AS pickup_ts FROM trip_records
    WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count IN (1, 2, 3, 4, 5, 6) AND pickup_at IS NOT NULL
)
SELECT borough AS pickup_borough, zone_name AS pickup_zone_name, hour(pickup_ts)::INTEGER AS hour_of_day,
       count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad,
       avg(fare_amount) FILTER (NOT is_bad_weather) AS fare_good, avg(fare_amount) FILTER (is_bad_weather) AS fare_bad,
       fare_bad / fare_good - 1 AS fare_uplift_pct
FROM rides LEFT JOIN zones ON pu_location_id = zone_id LEFT JOIN latest_weather ON date_trunc('hour', pickup_ts) = obs_hour
GROUP BY 1, 2, 3
