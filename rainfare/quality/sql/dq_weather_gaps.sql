WITH every_hour AS (
    SELECT unnest(generate_series(min(obs_hour), max(obs_hour), INTERVAL 1 HOUR)) AS h FROM weather
), unknown_hours AS (
    SELECT h, obs_hour, (SELECT count(*) FROM trips WHERE pickup_hour = h) AS n,
           h - to_hours(row_number() OVER (ORDER BY h)) AS run
    FROM every_hour LEFT JOIN weather ON obs_hour = h WHERE is_bad_weather IS NULL
)
SELECT min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_end, count(*)::INTEGER AS hours,
       count(*) FILTER (obs_hour IS NULL)::INTEGER AS missing_hours, sum(n)::BIGINT AS trips
FROM unknown_hours GROUP BY run
