SELECT pickup_zone_id, count(*) AS trips,
       avg(fare_amount) FILTER (daypart = 'morning_rush') AS morning_rush,
       avg(fare_amount) FILTER (daypart = 'midday') AS midday,
       avg(fare_amount) FILTER (daypart = 'evening_rush') AS evening_rush,
       avg(fare_amount) FILTER (daypart = 'night') AS night,
       avg(fare_amount) FILTER (daypart = 'late_night') AS late_night
FROM trips GROUP BY ALL
