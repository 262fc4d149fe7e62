WITH read AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON -> 'hourly' END AS hourly FROM weather_responses
), judged AS (
    SELECT latitude, longitude, date_trunc('hour', timezone('UTC', fetched_at)) AS hour,
           CASE WHEN http_status >= 400 THEN 'error_status'
                WHEN json_type(hourly) IS DISTINCT FROM 'OBJECT' THEN 'unreadable_body'
                WHEN list_bool_and([
                    (json_type(hourly -> name) = 'ARRAY'
                     AND json_array_length(hourly -> name) >= json_array_length(hourly -> 'time')) IS TRUE
                    FOR name IN ['time', 'temperature_2m', 'precipitation', 'wind_speed_10m', 'weathercode']
                ]) THEN 'usable'
                ELSE 'incomplete_arrays' END AS outcome
    FROM read
)
SELECT latitude, longitude, hour::DATE AS fetch_date, count(*) AS fetches,
       count(*) FILTER (outcome = 'usable') AS usable,
       count(*) FILTER (outcome = 'error_status') AS error_status,
       count(*) FILTER (outcome = 'unreadable_body') AS unreadable_body,
       count(*) FILTER (outcome = 'incomplete_arrays') AS incomplete_arrays,
       count(DISTINCT hour) - count(DISTINCT hour) FILTER (outcome = 'usable') AS failed_hours
FROM judged GROUP BY ALL
