SELECT trip_id, pickup_date, surge_multiplier, total_amount,
       pickup_date IN (SELECT event_date FROM calendar_events WHERE event_kind = 'holiday') AS is_holiday,
       pickup_date IN (SELECT event_date FROM calendar_events WHERE event_kind = 'event') AS has_event
FROM trips
