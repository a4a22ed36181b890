WITH marked AS (
    SELECT *, failed OR coalesce(duration_ns > 100000000, false) AS outlier,
           greatest(count(*) FILTER (outlier) OVER (), 1) AS outliers,
           greatest(count(*) FILTER (NOT outlier) OVER (), 1) AS baseline
    FROM $distinct_spans
), entries AS (
    SELECT *, 'span' AS attribute_scope, unnest(map_entries(span_attributes)) AS entry FROM marked
    UNION ALL
    SELECT *, 'resource', unnest(map_entries(resource_attributes)) FROM marked
), counts AS (
    SELECT attribute_scope, entry.key AS attribute_key, entry.value AS attribute_value, outliers, baseline,
           count(*) FILTER (outlier) AS outlier_spans, count(*) FILTER (NOT outlier) AS baseline_spans
    FROM entries
    WHERE entry.value IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY abs(outlier_spans::HUGEINT * baseline - baseline_spans::HUGEINT * outliers) DESC,
                                   attribute_scope, attribute_key, attribute_value)::INT AS delta_rank,
       * EXCLUDE (outliers, baseline),
       outlier_spans / outliers AS outlier_share,
       baseline_spans / baseline AS baseline_share
FROM counts
QUALIFY delta_rank <= 50
