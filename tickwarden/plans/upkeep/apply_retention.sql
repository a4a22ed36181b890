WITH stored(table_name, event_time, hours) AS (
    SELECT 'trades', event_time, 720 FROM trades
    UNION ALL SELECT 'user_orders', event_time, 720 FROM user_orders
    UNION ALL SELECT 'book_updates', event_time, 720 FROM book_updates
    UNION ALL SELECT 'frontend_actions', event_time, 720 FROM frontend_actions
    UNION ALL SELECT 'fund_transfers', event_time, 720 FROM fund_transfers
    UNION ALL SELECT 'social_posts', event_time, 720 FROM social_posts
    UNION ALL SELECT 'log_records', event_time, 72 FROM $timed_logs
    UNION ALL SELECT 'trace_spans', start_time, 72 FROM trace_spans
    UNION ALL SELECT 'metric_points', point_time, 72 FROM metric_points
)
SELECT table_name, event_time::DATE AS event_day,
       count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_expired
FROM (SELECT *, event_time + to_hours(hours) > (SELECT max(event_time) FROM trades) AS kept FROM stored)
GROUP BY ALL
