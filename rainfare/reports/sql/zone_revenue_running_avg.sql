WITH daily AS (SELECT pickup_zone_id, pickup_date, sum(coalesce(total_amount, 0)) AS revenue FROM trips GROUP BY ALL)
SELECT d.pickup_zone_id, d.pickup_date, d.revenue,
       count(*) FILTER (d.pickup_date - e.pickup_date < 7)::INTEGER AS window_days,
       avg(e.revenue) FILTER (d.pickup_date - e.pickup_date < 7) AS avg_revenue_7d, sum(e.revenue) AS running_revenue
FROM daily d JOIN daily e ON d.pickup_zone_id IS NOT DISTINCT FROM e.pickup_zone_id AND e.pickup_date <= d.pickup_date
GROUP BY ALL
