SELECT daypart, count(*) AS trips, avg(tip_amount / fare_amount) AS avg_tip_rate FROM trips GROUP BY ALL
