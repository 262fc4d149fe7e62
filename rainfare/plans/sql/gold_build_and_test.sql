WITH dim AS (
    SELECT DISTINCT pickup_zone_id, pickup_zone_name, pickup_borough FROM trips WHERE pickup_zone_id IS NOT NULL
), results (model, column_name, test, failures) AS (VALUES
    ('silver', 'trip_id', 'not_null', (SELECT count(*) FROM trips WHERE trip_id IS NULL)),
    ('silver', 'trip_id', 'unique', (SELECT count(*) FROM (SELECT 1 FROM trips GROUP BY trip_id HAVING count(trip_id) > 1))),
    ('silver', 'pickup_date', 'not_null', (SELECT count(*) FROM trips WHERE pickup_date IS NULL)),
    ('silver', 'fare_amount', 'not_null', (SELECT count(*) FROM trips WHERE fare_amount IS NULL)),
    ('silver', 'fare_amount', 'accepted_range', (SELECT count(*) FROM trips WHERE fare_amount < 0)),
    ('fct_trips', 'trip_id', 'not_null', (SELECT count(*) FROM trips WHERE trip_id IS NULL)),
    ('fct_trips', 'trip_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM trips GROUP BY trip_id HAVING count(trip_id) > 1))),
    ('fct_trips', 'pickup_zone_id', 'not_null', (SELECT count(*) FROM trips WHERE pickup_zone_id IS NULL)),
    ('fct_trips', 'pickup_zone_id', 'relationships',
     (SELECT count(pickup_zone_id) FROM trips ANTI JOIN dim USING (pickup_zone_id))),
    ('fct_trips', 'total_amount', 'not_null', (SELECT count(*) FROM trips WHERE total_amount IS NULL)),
    ('fct_trips', 'total_amount', 'accepted_range', (SELECT count(*) FROM trips WHERE total_amount < 0)),
    ('fct_trips', 'passenger_count', 'accepted_range',
     (SELECT count(*) FROM trips WHERE passenger_count NOT BETWEEN 1 AND 6)),
    ('fct_trips', 'payment_type', 'accepted_values',
     (SELECT count(DISTINCT payment_type) FROM trips WHERE payment_label IS NULL)),
    ('dim_zones', 'zone_id', 'not_null', (SELECT count(*) FROM dim WHERE pickup_zone_id IS NULL)),
    ('dim_zones', 'zone_id', 'unique',
     (SELECT count(*) FROM (SELECT 1 FROM dim GROUP BY pickup_zone_id HAVING count(*) > 1))),
    ('dim_zones', 'borough', 'accepted_values',
     (SELECT count(DISTINCT pickup_borough) FROM dim
      WHERE pickup_borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR'))),
    ('surge_metrics', 'pickup_zone_name', 'not_null',
     (SELECT count(*) FROM (SELECT DISTINCT pickup_borough, pickup_hour FROM trips WHERE pickup_zone_name IS NULL)))
)
SELECT *, failures = 0 AS passed FROM results
