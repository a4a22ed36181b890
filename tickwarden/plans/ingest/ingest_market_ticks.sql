WITH frames AS (
    SELECT message_id, json_extract(if(json_type(sent) = 'OBJECT', sent -> 'data', sent), '$[*]') AS items
    FROM $parsed_messages
    WHERE topic = 'market_ticker'
), items AS (
    SELECT message_id, generate_subscripts(items, 1)::INT - 1 AS item_no, unnest(items) AS item FROM frames
), numbered AS MATERIALIZED (
    SELECT *,
           [try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE) FOR text IN [
               item ->> 'c', item ->> 'o', item ->> 'h', item ->> 'l',
               coalesce(nullif(item ->> 'v', ''), '0'), coalesce(nullif(item ->> 'q', ''), '0')
           ]] AS numbers
    FROM items
    WHERE json_type(item, 's') = 'VARCHAR' AND json_type(item, 'E') IN ('BIGINT', 'UBIGINT')
)
SELECT message_id, item_no,
       item ->> 's' AS symbol,
       to_timestamp(floor((item ->> 'E')::BIGINT / 1000)) AS event_time,
       numbers[1] AS close_price, numbers[2] AS open_price, numbers[3] AS high_price, numbers[4] AS low_price,
       numbers[5] AS base_volume, numbers[6] AS quote_volume,
       0::BIGINT AS trade_count,
       '{' || array_to_string(
           [to_json(name) || ':' || regexp_replace(json_extract(item, name), '\.0$', '')
            FOR name IN list_sort(json_keys(item))], ','
       ) || '}' AS payload
FROM numbered
WHERE list_bool_and([coalesce(isfinite(number), false) FOR number IN numbers])
