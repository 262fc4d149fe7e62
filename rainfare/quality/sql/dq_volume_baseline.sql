WITH daily AS (
    SELECT d AS ingestion_date, (SELECT count(*) FROM bronze_trips WHERE ingestion_date = d) AS row_count
    FROM (
        SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS d
        FROM bronze_trips
    )
)
SELECT *, CASE WHEN count(*) OVER last_week = 7 THEN avg(row_count) OVER last_week END AS baseline_mean,
       CASE WHEN count(*) OVER last_week = 7 THEN stddev_samp(row_count) OVER last_week END AS baseline_stddev,
       abs(row_count - baseline_mean) > 3 * baseline_stddev AS is_anomaly
FROM daily WINDOW last_week AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
