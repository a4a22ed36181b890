WITH placed AS (
    SELECT user_id, event_time::DATE AS event_day,
           count(*) FILTER (status = 'NEW') AS orders_placed,
           count(*) FILTER (status = 'CANCELED') AS orders_canceled
    FROM (SELECT DISTINCT * FROM user_orders WHERE status IN ('NEW', 'CANCELED'))
    GROUP BY ALL
), traded AS (
    SELECT user_id, event_time::DATE AS event_day, count(*) AS fills, sum(price * quantity) AS traded_notional
    FROM $user_fills
    GROUP BY ALL
), moved AS (
    SELECT user_id, event_time::DATE AS event_day,
           count(*) FILTER (kind = 'deposit') AS deposits,
           sum(usd_value) FILTER (kind = 'deposit' AND isfinite(usd_value) AND usd_value > 0) AS deposited_usd,
           count(*) FILTER (kind = 'withdrawal') AS withdrawals,
           sum(usd_value) FILTER (kind = 'withdrawal' AND isfinite(usd_value) AND usd_value > 0) AS withdrawn_usd
    FROM (SELECT DISTINCT * FROM fund_transfers WHERE kind IN ('deposit', 'withdrawal'))
    GROUP BY ALL
), visited AS (
    SELECT user_id, event_time::DATE AS event_day,
           count(DISTINCT event_id) AS logins,
           count(DISTINCT nullif(client_ip, '')) AS login_ips
    FROM frontend_actions
    WHERE event_type = 'login'
    GROUP BY ALL
), joined AS (
    SELECT * FROM placed
    FULL JOIN traded USING (user_id, event_day)
    FULL JOIN moved USING (user_id, event_day)
    FULL JOIN visited USING (user_id, event_day)
)
SELECT user_id, event_day, coalesce(COLUMNS(* EXCLUDE (user_id, event_day)), 0) FROM joined WHERE user_id IS NOT NULL
