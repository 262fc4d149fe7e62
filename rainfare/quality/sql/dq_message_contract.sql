WITH fields (field_name, kind, required) AS (VALUES
    ('trip_id', 'text', true), ('vendor_id', 'int', false), ('pickup_datetime', 'text', true),
    ('dropoff_datetime', 'text', true), ('passenger_count', 'int', true), ('trip_distance', 'number', true),
    ('trip_duration_min', 'int', false), ('pickup_zone_id', 'int', true), ('dropoff_zone_id', 'int', true),
    ('pickup_zone_name', 'text', false), ('pickup_borough', 'text', false), ('dropoff_borough', 'text', false),
    ('fare_amount', 'number', true), ('surge_multiplier', 'number', false), ('total_amount', 'number', true),
    ('tip_amount', 'number', false), ('tolls_amount', 'number', false), ('payment_type', 'int', false)
), sent AS (
    SELECT *, nullif((payload -> field_name)::VARCHAR, 'null') AS written
    FROM trip_objects, fields WHERE payload IS NOT NULL
)
SELECT msg_partition, msg_offset, 'not_object' AS problem, NULL::VARCHAR AS field_name
FROM trip_objects WHERE payload IS NULL
UNION ALL
SELECT msg_partition, msg_offset, 'missing', field_name FROM sent WHERE required AND written IS NULL
UNION ALL
SELECT msg_partition, msg_offset, 'wrong_type', field_name FROM sent
WHERE written IS NOT NULL AND NOT CASE kind
    WHEN 'text' THEN starts_with(written, '"')
    WHEN 'number' THEN regexp_matches(written, '^-?\d')
    ELSE regexp_full_match(written, '-?\d+') AND TRY_CAST(written AS INTEGER) IS NOT NULL END
UNION ALL
SELECT msg_partition, msg_offset, 'key_mismatch', field_name FROM sent
WHERE field_name = 'trip_id' AND starts_with(written, '"') AND decode(msg_key) IS DISTINCT FROM (payload ->> 'trip_id')
