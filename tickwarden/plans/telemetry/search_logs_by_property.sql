SELECT time_unix_nano, service_name, severity_text, body,
       coalesce(log_attributes['http.status_code'], resource_attributes['http.status_code']) AS http_status
FROM log_records
WHERE severity_text ILIKE '%err%'
  AND http_status LIKE '%50%'
  AND coalesce(log_attributes['deployment.environment'], resource_attributes['deployment.environment'], '')
      NOT ILIKE '%staging%'
