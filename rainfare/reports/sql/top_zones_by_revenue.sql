SELECT row_number() OVER (ORDER BY revenue DESC, pickup_zone_id NULLS LAST)::INTEGER AS "position", *
FROM (SELECT pickup_zone_id, round(sum(coalesce(total_amount, 0)), 2) AS revenue FROM trips GROUP BY ALL)
QUALIFY "position" <= 10
