WITH outcomes AS (
    SELECT pickup_date, 'unique_trip_id' AS expectation,
           CASE WHEN trip_id IS NOT NULL THEN count(*) OVER (PARTITION BY trip_id) = 1 END AS ok FROM trips
    UNION ALL
    SELECT pickup_date, 'date_format', regexp_full_match(pickup_date::VARCHAR, '\d{4}-\d\d-\d\d') FROM trips
    UNION ALL
    SELECT pickup_date, 'dropoff_after_pickup', dropoff_ts > pickup_ts FROM trips
)
SELECT pickup_date, expectation, count(ok) AS checked_rows, count(*) FILTER (NOT ok) AS failing_rows,
       failing_rows = 0 AS passed
FROM outcomes GROUP BY 1, 2
