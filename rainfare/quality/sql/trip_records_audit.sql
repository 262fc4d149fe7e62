SELECT source_file, count(*) AS row_count,
       count(*) FILTER ((fare_amount > 0 AND trip_distance > 0 AND passenger_count IN (1, 2, 3, 4, 5, 6)
                         AND pickup_at IS NOT NULL) IS NOT TRUE) AS rejected,
       count(*) FILTER (strftime(timezone('UTC', pickup_at), '%Y-%m')
                        <> nullif(regexp_extract(source_file, '\d{4}-\d\d'), '')) AS outside_month,
       count(*) FILTER (copy_no > 1) AS repeats
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id, pickup_at, dropoff_at, passenger_count, trip_distance, store_and_fwd_flag,
                     pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, tolls_amount, total_amount
        ORDER BY source_file, row_no) AS copy_no
    FROM trip_records
) GROUP BY ALL
