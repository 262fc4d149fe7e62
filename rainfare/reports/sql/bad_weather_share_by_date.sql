SELECT pickup_date, count(*) AS trips, count(is_bad_weather) AS trips_known,
       count(*) FILTER (is_bad_weather) / nullif(trips_known, 0) AS bad_share
FROM silver GROUP BY pickup_date ORDER BY pickup_date
