WITH paced AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS cut
    FROM (SELECT DISTINCT * FROM frontend_actions WHERE user_id IS NOT NULL)
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(DISTINCT nullif(session_id, '')) AS browser_sessions
FROM (SELECT *, count(*) FILTER (cut) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paced)
GROUP BY user_id, visit
