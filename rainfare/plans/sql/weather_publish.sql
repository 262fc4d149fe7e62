-- Without msg_value, whose spelling is free.
WITH arrays AS (
    SELECT *, unnest(from_json(CASE WHEN json_valid(body) THEN body END -> 'hourly', '{
        "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
        "wind_speed_10m": ["DOUBLE"], "weathercode": ["INTEGER"]}'))
    FROM weather_responses WHERE http_status < 400
), hours AS (
    SELECT *, generate_subscripts("time", 1) AS n FROM arrays
    WHERE len(temperature_2m) >= len("time") AND len(precipitation) >= len("time")
      AND len(wind_speed_10m) >= len("time") AND len(weathercode) >= len("time")
)
SELECT response_id, (n - 1)::INTEGER AS hour_index, "time"[n] AS observation_time, latitude, longitude,
       temperature_2m[n] AS temperature_c, precipitation[n] AS precipitation_mm, wind_speed_10m[n] AS wind_speed_kmh,
       weathercode[n] AS weather_code, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
       "time"[n] AS msg_key
FROM hours
