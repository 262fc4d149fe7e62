SELECT d AS ingestion_date, count(*) FILTER (ingestion_date = d) AS row_count,
       count(DISTINCT trip_id) FILTER (ingestion_date = d) AS trips_day, count(DISTINCT trip_id) AS trips_7d
FROM (SELECT DISTINCT ingestion_date AS d FROM bronze_trips) JOIN bronze_trips ON ingestion_date BETWEEN d - 6 AND d
GROUP BY d
