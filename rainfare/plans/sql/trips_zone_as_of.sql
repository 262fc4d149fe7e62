SELECT trip_id, pickup_date, pickup_zone_id, zone_name, borough, service_area
FROM trips ASOF LEFT JOIN zone_snapshots ON pickup_zone_id = zone_id AND pickup_date >= snapshot_date
