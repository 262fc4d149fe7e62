WITH readings AS (
    SELECT DISTINCT ON (latitude, longitude, obs_hour, ingested_at_ts) * FROM weather_rows
    ORDER BY ingestion_ts DESC, kafka_offset DESC, kafka_partition DESC
), outcomes AS (
    SELECT DISTINCT ON (latitude, longitude, obs_hour) * FROM readings WHERE ingested_at_ts >= obs_hour
    ORDER BY ingested_at_ts DESC
)
SELECT ceil(epoch(obs_hour - f.ingested_at_ts) / 3600)::INTEGER AS lead_hours, count(*) AS forecasts,
       avg(abs(f.temperature_c - o.temperature_c)) AS temperature_mae,
       avg(abs(f.precipitation_mm - o.precipitation_mm)) AS precipitation_mae,
       avg(abs(f.wind_speed_kmh - o.wind_speed_kmh)) AS wind_mae
FROM readings f JOIN outcomes o USING (latitude, longitude, obs_hour) WHERE f.ingested_at_ts < obs_hour GROUP BY ALL
