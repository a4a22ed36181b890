WITH lines AS (
    SELECT service AS service_name, time_unix_nano, event_time,
           coalesce(severity_text, '') AS severity_text, coalesce(body, '') AS body
    FROM $timed_logs
)
SELECT service_name,
       row_number() OVER (PARTITION BY service_name ORDER BY time_unix_nano DESC, severity_text, body)::INT AS recency,
       time_unix_nano, event_time, severity_text, body
FROM lines
QUALIFY recency <= 200
