WITH hours AS (
    SELECT symbol, date_trunc('hour', event_time) AS window_start, sum(quantity) AS volume
    FROM $taker_trades
    GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start
    FROM hours
    GROUP BY symbol
), filled AS (
    SELECT symbol, window_start, coalesce(volume, 0) AS volume FROM grid LEFT JOIN hours USING (symbol, window_start)
)
SELECT *,
       avg(volume) OVER baseline AS baseline_mean,
       stddev_pop(volume) OVER baseline AS baseline_stddev,
       (volume - baseline_mean) / baseline_stddev AS z_score
FROM filled
WINDOW baseline AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 24 AND min(volume) OVER baseline < max(volume) OVER baseline AND z_score > 3
