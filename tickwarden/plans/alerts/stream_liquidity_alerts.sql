WITH closes AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, arg_max(update_id, step) AS last_update_id
    FROM $book_steps
    GROUP BY ALL
), flagged AS MATERIALIZED (
    SELECT * FROM $liquidity_drop_alerts JOIN closes USING (symbol, window_start)
)
SELECT 'volume_drop' AS rule_name, symbol, window_start, volume AS observed, previous_volume / 2 AS threshold,
       last_update_id
FROM flagged
WHERE volume_drop
UNION ALL
SELECT 'wide_spread', symbol, window_start, spread_bps, 50, last_update_id FROM flagged WHERE wide_spread
