SELECT *, (trips_bad / nullif(bad_hours, 0)) / (nullif(trips_good, 0) / good_hours) AS demand_ratio
FROM (
    SELECT pickup_zone_id, (SELECT count(*) FROM weather WHERE NOT is_bad_weather) AS good_hours,
           (SELECT count(*) FROM weather WHERE is_bad_weather) AS bad_hours,
           count(*) FILTER (NOT is_bad_weather) AS trips_good, count(*) FILTER (is_bad_weather) AS trips_bad
    FROM silver WHERE pickup_zone_id IS NOT NULL GROUP BY pickup_zone_id
)
