SELECT pickup_zone_id, count(*) AS points, avg(x) AS avg_precip_mm, avg(y) AS avg_surge,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT round(y, 10)) > 1
            THEN if(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)) END AS correlation
FROM (
    SELECT pickup_zone_id, pickup_hour, precipitation_mm AS x, avg(surge_multiplier) AS y FROM silver GROUP BY ALL
)
WHERE pickup_zone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
