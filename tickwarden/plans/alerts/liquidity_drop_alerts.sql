WITH states AS (
    SELECT *, bid_volume + ask_volume AS after, lag(after, 1, 0) OVER (PARTITION BY symbol ORDER BY step) AS before
    FROM $book_tops
), minutes AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start,
           arg_max(after, step) AS volume,
           arg_min(before, step) AS previous_volume,
           last(10000 * (best_ask - best_bid) / ((best_ask + best_bid) / 2) ORDER BY step) AS spread_bps
    FROM states
    GROUP BY ALL
)
SELECT *, volume < previous_volume / 2 AS volume_drop, coalesce(spread_bps > 50, false) AS wide_spread
FROM minutes
WHERE volume_drop OR wide_spread
