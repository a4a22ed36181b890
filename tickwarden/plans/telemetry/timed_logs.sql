-- Every log with its timestamp and a service that is never null.
SELECT *, make_timestamptz(time_unix_nano // 1000) AS event_time, coalesce(service_name, '') AS service
FROM log_records
