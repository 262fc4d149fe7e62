WITH measured AS (
    UNPIVOT (SELECT pickup_date, fare_amount, trip_distance, trip_duration_min::DOUBLE AS trip_duration_min FROM trips)
    ON fare_amount, trip_distance, trip_duration_min INTO NAME measure VALUE x
), shares AS (
    SELECT d, measure, count(*) FILTER (pickup_date = d) OVER whole AS day_values,
           count(*) FILTER (pickup_date < d) OVER whole AS baseline_values,
           count(*) FILTER (pickup_date = d) OVER so_far AS day_below,
           count(*) FILTER (pickup_date < d) OVER so_far AS baseline_below
    FROM (SELECT DISTINCT pickup_date AS d FROM trips) JOIN measured ON pickup_date BETWEEN d - 7 AND d
    WINDOW whole AS (PARTITION BY d, measure), so_far AS (PARTITION BY d, measure ORDER BY x)
)
SELECT d AS pickup_date, measure, day_values, baseline_values,
       max(abs(day_below / day_values - baseline_below / baseline_values)) AS ks_distance
FROM shares WHERE day_values > 0 AND baseline_values > 0 GROUP BY ALL
