SELECT d AS calendar_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       day(d)::INTEGER AS day_of_month, week(d)::INTEGER AS iso_week, isodow(d)::INTEGER AS iso_weekday,
       isodow(d) > 5 AS is_weekend,
       EXISTS (FROM calendar_events WHERE event_date = d AND event_kind = 'holiday') AS is_holiday,
       EXISTS (FROM calendar_events WHERE event_date = d AND event_kind = 'event') AS has_event
FROM (SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS d FROM trips)
