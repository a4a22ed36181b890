SELECT event_time::DATE AS event_day,
       count(*) FILTER (received_at < outage) AS rows_before,
       count(*) FILTER (received_at >= outage) AS rows_added,
       count(*) AS rows_after,
       sum(price * quantity) AS notional
FROM (SELECT *, (SELECT max(received_at) - INTERVAL 240 HOUR FROM trades) AS outage FROM $valid_fills)
GROUP BY ALL
