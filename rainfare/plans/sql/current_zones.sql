SELECT zone_id, zone_name, borough, service_area,
       (SELECT min(snapshot_date) FROM zone_snapshots s WHERE s.zone_id = zones.zone_id) AS first_listed,
       snapshot_date AS last_listed, snapshot_date = (SELECT max(snapshot_date) FROM zone_snapshots) AS is_active
FROM zones
