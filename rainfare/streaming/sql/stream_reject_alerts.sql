SELECT time_bucket(INTERVAL 15 MINUTE, msg_ts) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages, count(*) FILTER (NOT is_valid) AS rejected,
       rejected / messages AS reject_share, 100 * rejected > messages AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM sent_trips) GROUP BY window_start
