-- Each raw message once, with its payload as JSON if it is valid.
SELECT DISTINCT *, try_cast(payload AS JSON) AS sent FROM raw_messages
