WITH buckets AS (
    SELECT metric_name, series_labels, explicit_bounds, date_trunc('hour', point_time) AS window_start, bucket,
           sum(bucket_counts[bucket])::BIGINT AS n
    FROM (SELECT *, generate_subscripts(bucket_counts, 1) AS bucket FROM $ingest_metric_points)
    GROUP BY ALL
), placed AS (
    SELECT *, sum(n) OVER (histogram ORDER BY bucket) AS through, sum(n) OVER histogram AS total,
           if(bucket = 1, least(0, explicit_bounds[1]), explicit_bounds[bucket - 1]) AS low,
           coalesce(explicit_bounds[bucket], low) AS high
    FROM buckets
    WINDOW histogram AS (PARTITION BY metric_name, series_labels, explicit_bounds, window_start)
), read AS (
    SELECT *,
           [if(total > 0 AND through >= p * total, low + (high - low) * (p * total - through + n) / n, NULL)
            FOR p IN [0.5, 0.95, 0.99]] AS estimates
    FROM placed
)
SELECT metric_name, series_labels, explicit_bounds, window_start,
       list(n ORDER BY bucket) AS bucket_counts,
       sum(n)::BIGINT AS observations,
       arg_min(estimates[1], bucket) AS p50, arg_min(estimates[2], bucket) AS p95, arg_min(estimates[3], bucket) AS p99
FROM read
GROUP BY ALL
