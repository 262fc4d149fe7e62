SELECT pickup_borough, count(uplift) AS cells, avg(uplift) AS avg_uplift
FROM (
    SELECT pickup_borough,
           avg(fare_amount) FILTER (is_bad_weather) / avg(fare_amount) FILTER (NOT is_bad_weather) - 1 AS uplift
    FROM silver GROUP BY pickup_borough, pickup_zone_name, hour_of_day
)
GROUP BY ALL ORDER BY avg_uplift DESC NULLS LAST
