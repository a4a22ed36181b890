WITH activities AS (
    SELECT event_id, user_id, event_time, status AS kind, symbol AS detail, NULL AS usd
    FROM user_orders
    WHERE status IN ('NEW', 'CANCELED')
    UNION
    SELECT transfer_id, user_id, event_time, kind, NULL, usd_value
    FROM fund_transfers
    WHERE kind = 'withdrawal' AND isfinite(usd_value) AND usd_value > 0
    UNION
    SELECT event_id, user_id, event_time, event_type, nullif(client_ip, ''), NULL
    FROM frontend_actions
    WHERE event_type = 'login'
), history AS (
    SELECT *, (epoch_us(as_of) - epoch_us(event_time)) / 3600e6 AS hours
    FROM (SELECT DISTINCT user_id, date_trunc('day', event_time) + INTERVAL 24 HOUR AS as_of FROM activities)
    JOIN activities USING (user_id)
    WHERE hours > 0 AND hours <= 30 * 24
)
SELECT user_id, as_of,
       count(*) FILTER (kind = 'NEW' AND hours <= 1) AS orders_1h,
       count(*) FILTER (kind = 'NEW' AND hours <= 24) AS orders_1d,
       count(*) FILTER (kind = 'NEW') AS orders_30d,
       count(*) FILTER (kind = 'CANCELED' AND hours <= 24) AS cancels_1d,
       count(*) FILTER (kind = 'CANCELED') AS cancels_30d,
       count(DISTINCT detail) FILTER (kind = 'NEW') AS symbols_30d,
       coalesce(sum(usd) FILTER (hours <= 24), 0) AS withdrawn_usd_1d,
       coalesce(sum(usd), 0) AS withdrawn_usd_30d,
       coalesce(max(usd), 0) AS max_withdrawal_30d,
       count(*) FILTER (kind = 'login' AND hours <= 24) AS logins_1d,
       count(*) FILTER (kind = 'login') AS logins_30d,
       count(DISTINCT detail) FILTER (kind = 'login') AS login_ips_30d
FROM history
GROUP BY ALL
