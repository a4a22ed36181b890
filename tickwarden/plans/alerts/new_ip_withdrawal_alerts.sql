WITH logins AS (
    SELECT DISTINCT event_id, user_id, client_ip, event_time
    FROM frontend_actions
    WHERE event_type = 'login' AND client_ip != ''
)
SELECT DISTINCT l.event_id AS login_event_id, transfer_id, l.user_id, client_ip,
       l.event_time AS login_time, w.event_time AS withdrawal_time, usd_value,
       (epoch_us(w.event_time) - epoch_us(l.event_time)) / 1e6 AS gap_seconds
FROM logins l
JOIN fund_transfers w ON w.user_id = l.user_id
WHERE kind = 'withdrawal' AND isfinite(usd_value) AND usd_value >= 10000
  AND gap_seconds >= 0 AND gap_seconds < 3600
  AND EXISTS (FROM logins e WHERE e.user_id = l.user_id AND e.client_ip != l.client_ip AND e.event_time < l.event_time)
  AND NOT EXISTS (
      FROM logins e
      WHERE e.user_id = l.user_id AND e.client_ip = l.client_ip
        AND e.event_time < l.event_time AND e.event_time >= l.event_time - INTERVAL 720 HOUR
  )
