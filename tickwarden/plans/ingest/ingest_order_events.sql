WITH orders AS (
    SELECT *, sent ->> 'timestamp' AS stamp
    FROM $parsed_messages
    WHERE topic IN ('futures.order.create.event', 'futures.order.cancel.event') AND json_type(sent) = 'OBJECT'
), sound AS MATERIALIZED (
    SELECT * FROM orders
    WHERE list_bool_and([coalesce(isfinite(try_cast(coalesce(sent ->> name, '0') AS DOUBLE)), false) FOR name IN
              ['enginePrice', 'engineAmount', 'engineFunds', 'engineStopPrice', 'fee', 'marginAmount']])
      AND list_bool_and([regexp_full_match(coalesce(sent ->> name, '0'), '\d+(\.0*)?') FOR name IN
              ['userId', 'feeAssetId', 'quoteAssetId', 'leverage']])
      AND try_cast(coalesce(sent ->> 'userId', '0') AS BIGINT) IS NOT NULL
      AND list_bool_and([try_cast(coalesce(sent ->> name, '0') AS UINTEGER) IS NOT NULL FOR name IN
              ['feeAssetId', 'quoteAssetId', 'leverage']])
)
SELECT message_id, topic,
       coalesce(sent ->> 'orderId', '') AS order_id,
       coalesce(sent ->> 'userId', '0')::BIGINT AS user_id,
       coalesce(sent ->> 'symbol', '') AS symbol,
       sent ->> 'engineAction' AS engine_action,
       coalesce(sent ->> 'engineSide', '') AS engine_side,
       coalesce(sent ->> 'engineType', '') AS engine_type,
       coalesce(sent ->> 'engineStop', '') AS engine_stop,
       coalesce(sent ->> 'enginePrice', '0')::DOUBLE AS engine_price,
       coalesce(sent ->> 'engineAmount', '0')::DOUBLE AS engine_amount,
       coalesce(sent ->> 'engineFunds', '0')::DOUBLE AS engine_funds,
       coalesce(sent ->> 'engineStopPrice', '0')::DOUBLE AS engine_stop_price,
       coalesce(sent ->> 'fee', '0')::DOUBLE AS fee,
       coalesce(sent ->> 'feeAssetId', '0')::BIGINT AS fee_asset_id,
       coalesce(sent ->> 'quoteAssetId', '0')::BIGINT AS quote_asset_id,
       (sent ->> 'leverage')::BIGINT AS leverage,
       coalesce(sent ->> 'marginAmount', '0')::DOUBLE AS margin_amount,
       date_trunc('second', CASE
           WHEN regexp_full_match(stamp, '\d{10}') THEN to_timestamp(stamp::BIGINT)
           WHEN regexp_full_match(stamp, '\d{13}') THEN to_timestamp(stamp::BIGINT // 1000)
           WHEN regexp_matches(stamp, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d') THEN try_cast(stamp AS TIMESTAMPTZ)
           ELSE try_strptime(stamp, ['%Y%m%d%H%M%S', '%d %b %Y %H:%M:%S']) AT TIME ZONE 'UTC'
       END) AS event_time
FROM sound
WHERE event_time IS NOT NULL
