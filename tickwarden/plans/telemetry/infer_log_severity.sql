WITH requests AS (
    SELECT message_id, json_extract(sent, '$.resourceLogs[*].scopeLogs[*].logRecords[*]') AS records
    FROM $parsed_messages
    WHERE topic = 'otlp_logs'
), records AS (
    SELECT message_id, generate_subscripts(records, 1)::INT - 1 AS record_no, unnest(records) AS record FROM requests
), stated AS (
    SELECT *,
           coalesce(record ->> 'severity_text', record ->> 'severityText', '') AS text,
           coalesce(record ->> 'severity_number', record ->> 'severityNumber', '0')::INT AS number,
           text = '' AND number = 0 AS inferred,
           regexp_extract(lower(left(record ->> '/body/stringValue', 256)),
                          'trace|debug|dbug|warn|notice|err|alert|crit|emerg|fatal') AS word,
           CASE WHEN word IN ('alert', 'crit', 'emerg', 'fatal') THEN 21 WHEN word = 'err' THEN 17
                WHEN word IN ('warn', 'notice') THEN 13 WHEN word IN ('debug', 'dbug') THEN 5
                WHEN word = 'trace' THEN 1 ELSE 9 END AS guess
    FROM records
)
SELECT message_id, record_no,
       if(inferred, ['trace', 'debug', 'info', 'warn', 'error', 'fatal'][guess // 4 + 1], lower(text)) AS severity_text,
       if(inferred, guess, number) AS severity_number,
       inferred
FROM stated
