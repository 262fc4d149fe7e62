WITH cells AS (
    SELECT pickup_borough,
           avg(fare_amount) FILTER (is_bad_weather) / avg(fare_amount) FILTER (NOT is_bad_weather) - 1 AS uplift
    FROM silver GROUP BY pickup_borough, pickup_zone_name, hour_of_day
), points(panel, label, "value", height, zone) AS (
    SELECT 'uplift_by_borough', pickup_borough, avg(uplift), round(avg(uplift), 9), NULL::INT FROM cells GROUP BY 2
    UNION ALL
    SELECT 'trips_per_hour', strftime(pickup_hour, '%Y-%m-%dT%H:%M:%SZ'), count(*), NULL, NULL FROM trips GROUP BY 2
    UNION ALL
    SELECT 'top_zones_by_revenue', pickup_zone_id::VARCHAR, round(sum(coalesce(total_amount, 0)), 2) AS revenue, revenue,
           pickup_zone_id
    FROM trips GROUP BY pickup_zone_id
    UNION ALL SELECT 'tip_rate_by_daypart', daypart, avg(tip_amount / fare_amount), NULL, NULL FROM trips GROUP BY 2
    UNION ALL
    SELECT 'bad_weather_share_by_date', pickup_date::VARCHAR, avg(is_bad_weather::INT), NULL, NULL FROM silver GROUP BY 2
)
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY height DESC NULLS LAST, zone NULLS LAST, label NULLS LAST)::INTEGER
           AS "position",
       label, "value"::DOUBLE AS "value"
FROM points
QUALIFY panel <> 'top_zones_by_revenue' OR "position" <= 10
