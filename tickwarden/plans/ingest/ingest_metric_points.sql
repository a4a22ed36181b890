SELECT metric_kind, metric_name, host_name, coalesce(series_labels, '') AS series_labels, point_time,
       reading, NULL::BIGINT[] AS bucket_counts, NULL::DOUBLE[] AS explicit_bounds
FROM metric_points
WHERE metric_kind IN ('gauge', 'sum') AND isfinite(reading)
UNION
SELECT metric_kind, metric_name, host_name, coalesce(series_labels, ''), point_time,
       NULL, bucket_counts, explicit_bounds
FROM metric_points
WHERE metric_kind = 'histogram'
  AND len(explicit_bounds) > 0
  AND explicit_bounds = list_sort(list_distinct([bound FOR bound IN explicit_bounds IF isfinite(bound)]))
  AND len(bucket_counts) = len(explicit_bounds) + 1
  AND len([n FOR n IN bucket_counts IF n >= 0]) = len(bucket_counts)
