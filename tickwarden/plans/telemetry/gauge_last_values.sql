WITH points AS (
    SELECT metric_name, host_name, coalesce(series_labels, '') AS series_labels, point_time, max(reading) AS reading
    FROM metric_points
    WHERE metric_kind = 'gauge' AND isfinite(reading)
    GROUP BY ALL
)
SELECT metric_name, host_name, series_labels, time_bucket(INTERVAL 5 MINUTE, point_time) AS window_start,
       arg_max(reading, point_time) AS last_reading, min(reading) AS min_reading, max(reading) AS max_reading,
       avg(reading) AS mean_reading, count(*) AS points
FROM points
GROUP BY ALL
