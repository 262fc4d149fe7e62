WITH bad AS (FROM weather WHERE is_bad_weather), starts AS (
    SELECT obs_hour AS episode_start FROM bad WHERE obs_hour - INTERVAL 1 HOUR NOT IN (SELECT obs_hour FROM bad)
), episodes AS (
    SELECT episode_start, max(obs_hour) + INTERVAL 1 HOUR AS episode_end, count(*)::INTEGER AS hours,
           sum(precipitation_mm) AS total_precip_mm, max(wind_speed_kmh) AS max_wind_kmh
    FROM bad ASOF JOIN starts ON obs_hour >= episode_start GROUP BY ALL
)
SELECT episodes.*, count(pickup_ts) AS trips, avg(surge_multiplier) AS avg_surge
FROM episodes LEFT JOIN trips ON pickup_ts >= episode_start AND pickup_ts < episode_end GROUP BY ALL
