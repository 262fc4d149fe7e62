WITH filled AS (
    UNPIVOT (SELECT count(*) AS all_rows, count(COLUMNS('^(trip|vendor|pickup|dropoff|pa|fare|surge|to|tip)')) FROM bronze_trips)
    ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled_rows
), results AS (
    SELECT 'present' AS expectation, column_name, filled_rows, if(filled_rows = 0, all_rows, 0) AS failing_rows FROM filled
    UNION ALL
    SELECT 'not_null', column_name, filled_rows, all_rows - filled_rows
    FROM filled WHERE column_name IN ('trip_id', 'pickup_datetime', 'fare_amount')
    UNION ALL
    SELECT 'between', 'passenger_count', count(passenger_count), count(*) FILTER (passenger_count NOT BETWEEN 1 AND 6)
    FROM bronze_trips
    UNION ALL
    SELECT 'between', 'fare_amount', count(fare_amount), count(*) FILTER (fare_amount NOT BETWEEN 0 AND 1000)
    FROM bronze_trips
)
SELECT *, failing_rows = 0 AS passed FROM results
