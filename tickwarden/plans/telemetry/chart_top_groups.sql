WITH tagged AS (
    SELECT *, log_attributes['client.id'] AS client, date_trunc('hour', event_time) AS window_start
    FROM $timed_logs
    WHERE client IS NOT NULL
), ranks AS (
    SELECT client, row_number() OVER (ORDER BY count(*) DESC, client)::INT AS place FROM tagged GROUP BY client
), placed AS (
    SELECT *, if(place <= 10, place, 0) AS series_no, if(place <= 10, client, '(other)') AS series_name
    FROM tagged JOIN ranks USING (client)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT window_start) FROM placed)) AS window_start
    FROM (SELECT DISTINCT series_no, series_name FROM placed)
)
SELECT series_no, window_start, series_name, count(client) AS logs,
       count(*) FILTER (severity_number >= 17) AS error_logs, count(DISTINCT service_name) AS services
FROM grid LEFT JOIN placed USING (series_no, series_name, window_start)
GROUP BY ALL
