SELECT pickup_borough, payment_label, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS trip_share,
       sum(coalesce(total_amount, 0)) AS revenue, avg(tip_amount / fare_amount) AS avg_tip_rate
FROM trips GROUP BY 1, 2
