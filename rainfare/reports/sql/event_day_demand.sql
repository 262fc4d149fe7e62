WITH occasions AS (SELECT DISTINCT event_date, event_name, borough FROM calendar_events), ordinary AS (
    SELECT o.*, pickup_date, count(*) FILTER (o.borough IS NULL OR o.borough = pickup_borough) AS n
    FROM occasions o JOIN trips ON abs(pickup_date - event_date) IN (7, 14, 21)
    WHERE pickup_date NOT IN (SELECT event_date FROM calendar_events) GROUP BY ALL
), on_the_day AS (
    SELECT o.*, count(pickup_ts) AS trips, avg(surge_multiplier) AS avg_surge
    FROM occasions o LEFT JOIN trips ON pickup_date = event_date AND (o.borough IS NULL OR o.borough = pickup_borough)
    GROUP BY ALL
)
SELECT d.*, median(n) AS baseline_trips, d.trips / nullif(median(n), 0) AS demand_ratio
FROM on_the_day d LEFT JOIN ordinary o
  ON o.event_date = d.event_date AND o.event_name = d.event_name AND o.borough IS NOT DISTINCT FROM d.borough
GROUP BY 1, 2, 3, 4, 5
