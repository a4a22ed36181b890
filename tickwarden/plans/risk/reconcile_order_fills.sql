WITH reported AS (
    SELECT order_id, coalesce(max(filled_quantity) FILTER (isfinite(filled_quantity)), 0) AS reported_quantity
    FROM user_orders
    GROUP BY ALL
), executed AS (
    SELECT order_id, sum(quantity) AS quantity, count(*) AS n FROM $valid_fills WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id,
       CASE WHEN reported_quantity IS NULL THEN 'unknown_order'
            WHEN reported_quantity - coalesce(quantity, 0) > 0.000001 THEN 'missing_trades'
            WHEN coalesce(quantity, 0) - reported_quantity > 0.000001 THEN 'unreported_fills' END AS break_kind,
       reported_quantity, coalesce(quantity, 0) AS executed_quantity, coalesce(n, 0) AS fills
FROM reported FULL JOIN executed USING (order_id)
WHERE break_kind IS NOT NULL
