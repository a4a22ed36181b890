WITH RECURSIVE sales AS (
    SELECT DISTINCT symbol, s.event_time::DATE AS day, s.quantity, s.user_id AS seller, b.user_id AS buyer
    FROM $user_fills s
    JOIN $user_fills b USING (symbol, trade_id)
    WHERE s.side = 'SELL' AND b.side = 'BUY' AND s.user_id != b.user_id
), links AS MATERIALIZED (
    SELECT DISTINCT a.seller AS user_id, a.buyer AS partner
    FROM sales a JOIN sales b USING (symbol, day, quantity)
    WHERE a.seller = b.buyer AND a.buyer = b.seller
), reach AS (
    SELECT user_id, user_id AS other FROM links
    UNION
    SELECT r.user_id, l.partner FROM reach r JOIN links l ON l.user_id = r.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links l WHERE l.user_id = r.user_id) AS partners
FROM reach r
GROUP BY user_id
