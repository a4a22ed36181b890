WITH sessions AS (
    SELECT session_id,
           first(user_id ORDER BY event_time, event_id) FILTER (user_id IS NOT NULL) AS user_id,
           min(event_time) AS started_at,
           max(event_time) AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
           count(*) AS event_count,
           count(*) FILTER (event_type = 'error') AS errors,
           first(event_type ORDER BY event_time, event_id) AS first_event,
           last(event_type ORDER BY event_time, event_id) AS last_event,
           string_agg(list_position(['login', 'page_view', 'order_form', 'order_submit'], event_type), ''
                      ORDER BY event_time, event_id) AS steps
    FROM (SELECT DISTINCT * FROM frontend_actions WHERE session_id != '')
    GROUP BY session_id
)
SELECT * EXCLUDE (steps),
       CASE WHEN steps LIKE '%1%2%3%4%' THEN 4 WHEN steps LIKE '%1%2%3%' THEN 3
            WHEN steps LIKE '%1%2%' THEN 2 WHEN steps LIKE '%1%' THEN 1 ELSE 0 END AS funnel_step
FROM sessions
