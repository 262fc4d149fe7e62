WITH changes AS (
    FROM (SELECT DISTINCT * FROM zone_snapshots)
    QUALIFY [zone_name, borough, service_area] IS DISTINCT FROM
            lag([zone_name, borough, service_area]) OVER (PARTITION BY zone_id ORDER BY snapshot_date)
)
SELECT zone_id, zone_name, borough, service_area, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY zone_id ORDER BY snapshot_date) AS valid_to, valid_to IS NULL AS is_current
FROM changes
