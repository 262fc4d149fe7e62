SELECT *, (rank() OVER by_revenue)::INTEGER AS revenue_rank, (dense_rank() OVER by_revenue)::INTEGER AS dense_revenue_rank
FROM (
    SELECT pickup_borough, pickup_zone_id, count(*) AS trips, round(sum(coalesce(total_amount, 0)), 2) AS revenue
    FROM trips GROUP BY ALL
)
WINDOW by_revenue AS (PARTITION BY pickup_borough ORDER BY revenue DESC)
