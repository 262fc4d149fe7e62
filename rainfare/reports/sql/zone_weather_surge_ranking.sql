WITH used AS (FROM silver WHERE surge_multiplier > 0), usual AS (
    SELECT pickup_zone_id, hour_of_day, avg(surge_multiplier) AS usual_surge, avg(fare_amount) AS usual_fare
    FROM used WHERE NOT is_bad_weather GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY round(surge_ratio, 9) DESC)::INTEGER AS surge_rank
FROM (
    SELECT pickup_zone_id, count(*) AS matched_trips, sum(surge_multiplier) / sum(usual_surge) AS surge_ratio,
           sum(fare_amount) / sum(usual_fare) AS fare_ratio
    FROM used JOIN usual USING (pickup_zone_id, hour_of_day) WHERE is_bad_weather GROUP BY ALL
)
