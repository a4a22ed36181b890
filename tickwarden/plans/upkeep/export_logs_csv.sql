WITH fields AS (
    SELECT time_unix_nano, coalesce(severity_number, 0) AS number,
           [format('''{}'':''{}''', replace(replace(e.key, '\', '\\'), '''', '\'''),
                   replace(replace(coalesce(e.value, ''), '\', '\\'), '''', '\'''))
            FOR e IN list_sort(map_entries(log_attributes))] AS entries,
           severity_text, body
    FROM log_records
    WHERE resource_attributes['deployment.environment'] = 'production'
      AND resource_attributes['service.name'] = 'ledger'
), lines AS (
    SELECT time_unix_nano,
           concat('"', replace(severity_text, '"', '""'), '",', number, ',"', replace(body, '"', '""'), '","{',
                  replace(array_to_string(entries, ','), '"', '""'), '}"') AS csv_line
    FROM fields
)
SELECT row_number() OVER (ORDER BY time_unix_nano, csv_line) AS line_no, * FROM lines
