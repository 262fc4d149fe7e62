WITH kept AS (
    SELECT ingestion_date, count(*) AS winners, count(pickup_ts) AS readable_winners FROM winning_rows GROUP BY ALL
)
SELECT ingestion_date, count(*) AS rows_in, count(*) FILTER ((fare_amount > 0) IS NOT TRUE) AS bad_fare,
       count(*) FILTER ((passenger_count BETWEEN 1 AND 6) IS NOT TRUE) AS bad_passengers,
       count(*) FILTER ((trip_distance > 0) IS NOT TRUE) AS bad_distance,
       count(*) FILTER (NOT is_valid) AS rejected, rejected / rows_in AS reject_share, 100 * rejected > rows_in AS alert,
       count(*) FILTER (is_valid) - coalesce(max(winners), 0) AS superseded,
       coalesce(max(winners - readable_winners), 0) AS bad_time, coalesce(max(readable_winners), 0) AS rows_out
FROM trip_rows LEFT JOIN kept USING (ingestion_date) GROUP BY ingestion_date
