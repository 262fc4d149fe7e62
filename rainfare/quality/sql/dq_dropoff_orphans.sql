SELECT dropoff_zone_id, count(*) AS trips, min(pickup_date) AS first_date, max(pickup_date) AS last_date,
       dropoff_zone_id IN (SELECT zone_id FROM zone_snapshots) AS in_lookup
FROM trips t
WHERE dropoff_zone_id IS NOT NULL AND NOT EXISTS (FROM trips p WHERE p.pickup_zone_id = t.dropoff_zone_id)
GROUP BY dropoff_zone_id
