SELECT DISTINCT event_id, event_time, session_id,
       sha256('salt-1:' || user_id) AS user_hash,
       sha256('salt-1:' || nullif(client_ip, '')) AS ip_hash,
       event_type, coalesce(element, '') AS element, coalesce(properties, '') AS properties,
       coalesce(json_type(try_cast(properties AS JSON)) = 'OBJECT', false) AS properties_valid,
       coalesce(metadata, '') AS metadata
FROM frontend_actions
WHERE session_id != '' AND event_type != ''
