WITH points AS (
    SELECT metric_name, host_name, coalesce(series_labels, '') AS series_labels, point_time, max(reading) AS reading
    FROM metric_points
    WHERE metric_kind = 'sum' AND isfinite(reading) AND reading >= 0
    GROUP BY ALL
), steps AS (
    SELECT *, reading - lag(reading) OVER series AS change,
           (epoch_us(point_time) - epoch_us(lag(point_time) OVER series)) / 1e6 AS length
    FROM points
    WINDOW series AS (PARTITION BY metric_name, host_name, series_labels ORDER BY point_time)
)
SELECT metric_name, host_name, series_labels, time_bucket(INTERVAL 5 MINUTE, point_time) AS window_start,
       sum(if(change < 0, reading, change)) AS increase,
       count(*) FILTER (change < 0) AS resets,
       increase / sum(length) AS rate_per_second
FROM steps
WHERE change IS NOT NULL
GROUP BY 1, 2, 3, 4
