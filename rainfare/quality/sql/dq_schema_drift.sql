WITH objects AS (
    SELECT timezone('UTC', msg_ts)::DATE AS msg_date, payload,
           ['trip_id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'trip_distance',
            'trip_duration_min', 'pickup_zone_id', 'dropoff_zone_id', 'pickup_zone_name', 'pickup_borough',
            'dropoff_borough', 'fare_amount', 'surge_multiplier', 'total_amount', 'tip_amount', 'tolls_amount',
            'payment_type'] AS declared_names
    FROM trip_objects WHERE payload IS NOT NULL
), names AS (SELECT DISTINCT msg_date, unnest(json_keys(payload) || declared_names) AS field_name FROM objects)
SELECT msg_date, field_name, list_contains(declared_names, field_name) AS declared, count(*) AS objects,
       count(*) FILTER (list_contains(json_keys(payload), field_name)) AS present,
       count(*) FILTER (json_type(payload, '/' || field_name) <> 'NULL') AS filled,
       CASE WHEN NOT declared THEN 'unexpected' WHEN filled = 0 THEN 'missing' ELSE 'ok' END AS status
FROM names JOIN objects USING (msg_date) GROUP BY 1, 2, 3
