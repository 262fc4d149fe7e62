SELECT pickup_zone_id, pickup_zone_name, pickup_borough, zone_name, borough,
       CASE WHEN zone_name IS NULL AND borough IS NULL THEN 'unlisted'
            WHEN pickup_zone_name IS NULL OR pickup_borough IS NULL THEN 'missing'
            WHEN lower(nfc_normalize(trim(pickup_zone_name, ' '))) = lower(nfc_normalize(trim(zone_name, ' ')))
             AND lower(nfc_normalize(trim(pickup_borough, ' '))) = lower(nfc_normalize(trim(borough, ' ')))
            THEN 'spelling'
            ELSE 'different' END AS conflict,
       count(*) AS trips, min(pickup_date) AS first_date, max(pickup_date) AS last_date
FROM trips ASOF LEFT JOIN zone_snapshots ON pickup_zone_id = zone_id AND pickup_date >= snapshot_date
WHERE pickup_zone_id IS NOT NULL
  AND (pickup_zone_name IS DISTINCT FROM zone_name OR pickup_borough IS DISTINCT FROM borough)
GROUP BY ALL
