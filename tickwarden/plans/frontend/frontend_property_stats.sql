WITH views AS (
    SELECT DISTINCT event_id, event_time, try_cast(properties AS JSON) AS facts, try_cast(metadata AS JSON) AS context,
           CASE WHEN json_type(facts, '/perf/load_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (facts ->> '/perf/load_ms')::DOUBLE END AS load_ms
    FROM frontend_actions
    WHERE event_type = 'page_view'
)
SELECT event_time::DATE AS event_day,
       if(json_type(facts, 'page') = 'VARCHAR', facts ->> 'page', '') AS page,
       if(json_type(context, 'device') = 'VARCHAR', context ->> 'device', '') AS device,
       count(*) AS page_views, count(load_ms) AS timed_views, avg(load_ms) AS mean_load_ms, max(load_ms) AS max_load_ms
FROM views
GROUP BY ALL
